"""Merging into a store by key, on rows made up for the test."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from corvid.sources.merge_store import MergeStore

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("seen", T.LongType()), T.StructField("text", T.StringType())])


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def files(path):
    return {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{path}/data/**/*.parquet", recursive=True)}


def latest(rows):
    best = {}
    rank = lambda row: [(value is not None, value) if value is not None else (False,) for value in row[1:]]
    for row in rows:
        if row[0] not in best or rank(row) > rank(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=repr)


def content(store):
    return sorted(map(tuple, store.read().collect()), key=repr)


def test_merges_in_any_split(spark, tmp_dir):
    rng = random.Random(1)
    ids = [None, "", *[f"k{n}" for n in range(300)]]
    rows = [(rng.choice(ids), rng.choice([None, 1, 2, 3]), rng.choice([None, "", "a", "b"])) for _ in range(2000)]
    for split in ([0, 2000], [0, 5, 900, 910, 2000]):
        store = MergeStore(spark, f"{tmp_dir}/{len(split)}", SCHEMA, ["id"], ["seen"], buckets=8).create()
        assert content(store) == []
        for start, end in zip(split, split[1:]):
            store.merge(table(spark, rows[start:end]))
            assert content(store) == latest(rows[:end])


def test_small_merge_leaves_other_files_alone(spark, tmp_dir):
    store = MergeStore(spark, tmp_dir + "/store", SCHEMA, ["id"], ["seen"], buckets=64).create()
    rows = [(f"k{n}", 5, "old") for n in range(2000)]
    assert store.merge(table(spark, rows)) == 1
    before, folders = files(store.path), store.folders()
    new = [(f"k{n}", 6, "new") for n in range(10)]
    assert store.merge(table(spark, new)) == 2
    assert before.items() <= files(store.path).items()
    replaced = {bucket for bucket, folder in store.folders().items() if folder != folders[bucket]}
    assert 1 <= len(replaced) <= 10
    # Rows that are known, or older than what is there, do not even make a version.
    assert store.merge(table(spark, new + rows)) == 2
    assert content(store) == latest(rows + new)


def test_one_of_two_merges_at_once_fails(spark, tmp_dir):
    store = MergeStore(spark, tmp_dir + "/store", SCHEMA, ["id"], ["seen"]).create()
    store.merge(table(spark, [("a", 1, "x")]))
    with pytest.raises(AnalysisException):
        store._write_version(1, {})
    with pytest.raises(AnalysisException):
        store.create()
    assert content(store) == [("a", 1, "x")]
