"""Fill-in-the-middle texts against a version that works character by character.
All texts are made up for the test."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm.fill_in_middle import CharacterEnds, fill_in_middle, restored_text

ODD = [None, "", " ", "a", "é", "🙂", "🙂🙂é", "has <M> in it", "<S>", "<", "P>", "n" * 70_000, "äöü€🙂 " * 40_000, "same", "same"]


def expected(number, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if number is None else number}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(sign in text for sign in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return number, len(text), "plain", None, None, text
    low, high = sorted([h[0] % (len(text) + 1), h[1] % (len(text) + 1)])
    prefix, middle, suffix = "<P>" + text[:low], "<M>" + text[low:high], "<S>" + text[high:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return number, len(text), form, low, high - low, (suffix + prefix if form == "spm" else prefix + suffix) + middle


def test_character_ends():
    data = np.frombuffer("aé€🙂\0z é".encode() * 5, np.uint8)
    ends = CharacterEnds(data)
    text = data.tobytes().decode()
    starts = np.array([len(text[:n].encode()) for n in range(len(text) + 1)])
    assert ends.byte_after(np.arange(len(text) + 1)).tolist() == starts.tolist()
    assert ends.count_before(starts).tolist() == list(range(len(text) + 1))


def test_against_characters(spark):
    rng = np.random.default_rng(2)
    random = ["".join(rng.choice(list("ab é€🙂<>PSM"), rng.integers(1, 60))) for _ in range(300)]
    rows = [(i, text) for i, text in enumerate(ODD + random)] + [(None, "without an id"), (3, "another text of one id")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, id string, n int").repartition(3)
    made = fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert {tuple(row)[:6] for row in made} == {expected(*row) for row in rows}
    assert len(made) == len(rows)
    assert sorted(row.back for row in made) == sorted(text or "" for _, text in rows)
    assert {row.form for row in made} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("seed", [1, 2])
def test_seed_and_shares(spark, seed):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = [row.form for row in fill_in_middle(docs, seed=seed, plain_share=0, suffix_first_share=100).collect()]
    assert forms == ["spm"] * 500
    assert fill_in_middle(docs.limit(0)).collect() == []
