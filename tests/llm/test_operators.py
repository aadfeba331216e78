"""Each operator on small tables made for the test, against brute force, a round
trip or a stated result.  All texts, names and numbers here are made up."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corvid.llm import decontamination, embedding_duplicates, language, licences, main_text, near_duplicates
from corvid.llm import personal_data, repeated_passages, sentence_pieces, token_shards
from corvid.llm.components import connected_components

ODD = [None, "", " \n\t ", "one", "one", "ÉTÉ 🙂   x", "n" * 30_000, "1 " * 3_000]


def prose(rng: random.Random, words: int) -> list[str]:
    return [rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(words)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, exact copies, near copies, a shared passage and periodic text."""
    rng = random.Random(4)
    base, passage = prose(rng, 120), prose(rng, 60)
    near = []
    for n in range(12):
        words = base.copy()
        for _ in range(n // 2):
            words[rng.randrange(120)] = "changed"
        near.append(" ".join(words))
    shared = [" ".join(prose(rng, 40) + passage + prose(rng, 30 * n)) for n in range(4)]
    return [*ODD, " ".join(base).upper(), *near, *shared, "x y z " * 60, " ".join(prose(rng, 50) * 2)]


def documents(spark, texts, name="text"):
    """With further columns whose names the operators use themselves."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, {name} string, id string, seed int").repartition(3)


def windows(words: list, size: int) -> list[tuple]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def components(nodes, linked) -> dict:
    least = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_duplicates(spark, texts):
    fold = {ord(upper): upper.lower() for upper in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    split = [(text or "").translate(fold).encode().split() for text in texts]
    sets = [set(windows(w, 5) or ([tuple(w)] if w else [])) for w in split]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), pairs)
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(sets[i]), c, c == i) for i, c in expected.items()}


def test_repeated_passages(spark, texts):
    split = [(text or "").encode().split() for text in texts]
    seen = Counter(window for words in split for window in windows(words, 35))
    expected = {}
    for i, words in enumerate(split):
        keep = [True] * len(words)
        for start, window in enumerate(windows(words, 35)):
            if seen[window] > 1:
                keep[start : start + 35] = [False] * 35
        expected[i] = b" ".join(word for word, k in zip(words, keep) if k).decode()
    rows = repeated_passages.remove_repeated_passages(documents(spark, texts)).collect()
    assert {row.doc_id: row.kept_text for row in rows} == expected


def test_rows_without_an_id_and_with_one_id(spark):
    # Addresses and texts are made up for the test.
    rng = random.Random(8)
    item, passage, copied, twin = (prose(rng, n) for n in (20, 40, 50, 30))
    mail = " ".join([*twin, "a.b@mail.example.org"])
    texts = [
        (None, " ".join(copied)), (None, " ".join(copied)), (1, " ".join(copied)),
        (2, mail), (2, mail), (2, "c@mail.example.org " + " ".join(prose(rng, 20))), (None, "to d@mail.example.org"),
        (None, " ".join(prose(rng, 5) + item)), (3, " ".join(prose(rng, 9) + item)), (3, "clean"),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    left = Counter((row.doc_id, row.text) for row in near_duplicates.without_near_duplicates(docs).collect())
    assert left == Counter([(1, texts[2][1]), *texts[4:]])
    groups = near_duplicates.near_duplicates(docs).groupBy("component_id").agg(F.sum(F.col("kept").cast("int")).alias("kept")).collect()
    assert {row.component_id: row.kept for row in groups} == {1: 1, 2: 2, 3: 2, None: 2}
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    left = Counter(map(tuple, decontamination.without_benchmark_passages(docs, benchmark).collect()))
    assert left == Counter(text for text in texts if " ".join(item) not in text[1])
    assert sorted(str(row.doc_id) for row in decontamination.find_benchmark_passages(docs, benchmark).collect()) == ["3", "None"]
    clean = Counter(map(tuple, personal_data.redact(docs).collect()))
    assert clean == Counter((i, re.sub(r"\S+@\S+", "[EMAIL]", text)) for i, text in texts)
    repeats = spark.createDataFrame([(None, " ".join(passage)), (5, " ".join(passage)), (5, "other words")], "doc_id long, text string")
    kept = repeated_passages.remove_repeated_passages(repeats).collect()
    assert sorted((str(row.doc_id), row.kept_text) for row in kept) == [("5", ""), ("5", "other words"), ("None", "")]


def test_language_on_unseen_texts(spark):
    rng = random.Random(1)
    words = {"aa": ["lorna", "tiva", "solna", "berna"], "bb": ["kzet", "wrozk", "czyk", "trzek"]}
    rows = [(i, lang := rng.choice("ab") * 2, " ".join(rng.choices(words[lang], k=9))) for i in range(80)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    asked = documents(spark, ["Lorna tiva", "wrozk!", "tivalorna", "wkzet", "12 34 _", "", None])
    found = {row.doc_id: row.lang_pred for row in language.predict_language(asked, model).collect()}
    assert found == {0: "aa", 1: "bb", 2: "aa", 3: "bb", 4: "und", 5: "und", 6: "und"}
    assert {row.doc_id for row in language.keep_identified(asked, model).collect()} == {0, 1, 2, 3}


def test_personal_data_is_redacted(spark):
    given = ["write to ab.c@mail.example.org, now", "é🙂 +49 (30) 123-4567 and 4111-1111 1111 1111", "10.0.0.256 and 10.0.0.25", "", None]
    found = {row.doc_id: row.text for row in personal_data.redact(documents(spark, given)).collect()}
    assert found == {0: "write to [EMAIL], now", 1: "é🙂 [PHONE] and [CARD]", 2: "10.0.0.256 and [IP]", 3: "", 4: None}


def test_pieces_decode_to_the_text(spark, texts):
    model = sentence_pieces.default_piece_model()
    given = [*texts, "a  b\n\n c ", "a literal ▁ stays"]
    rows = sentence_pieces.encode_and_check(documents(spark, given), model).collect()
    assert len(rows) == len(given) and all(row.decodes_exactly for row in rows)


def test_best_path_beats_all_others(spark):
    model = sentence_pieces.default_piece_model()
    number = {piece: i for i, piece in enumerate(model.pieces) if piece and i not in model.byte_ids}

    def best(text: bytes) -> float:
        scores = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            scores[end] = max(scores[a] + model.scores[number[text[a:end]]] if text[a:end] in number else -np.inf for a in range(end))
        return scores[-1]

    for part, ids in zip(parts := [b" another", b" tokens", b" unbelievable"], sentence_pieces.best_paths(model, parts)):
        assert model.scores[np.frombuffer(ids, np.int32)].sum() == pytest.approx(best(part))


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(2)
    item = prose(rng, 20)
    changed = item.copy()
    changed[5] = changed[11] = "other"
    given = [" ".join(prose(rng, 30) + item), " ".join(changed).upper() + "!", " ".join(item[:9] + prose(rng, 9)), "", None]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents(spark, given), benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == {(0, 7), (1, 7)}


def test_benchmark_passages_of_code_and_short_texts(spark):
    code = "x = 3 + 4 * y ; z = x - 1 / w"
    given = [f"see {code} there", "(x) = 3 + 4 * y; so", "so Who, (wrote) it? who wrote it", "who has wrote it", "a = b", "a + b"]
    items = [(1, code), (2, "who wrote it"), (3, "a = b"), (4, ""), (5, "one two three four five six seven")]
    given += ["one two three four five six 7", "zero one two three four five six seven"]
    found = decontamination.find_benchmark_passages(documents(spark, given), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(row.doc_id, row.item_id, row.first_word, row.equal_words) for row in found} == {(0, 1, 1, 13), (2, 2, 1, 3), (4, 3, 0, 3), (7, 5, 1, 7)}


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.1, base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [None] * 16), (104, [])]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = np.triu(unit @ unit.T >= 0.95, 1)
    expected = components(range(len(vectors)), list(zip(*np.nonzero(linked))))
    counts = (linked | linked.T).sum(1)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {row.vec_id: (row.n_links, row.component_id) for row in embedding_duplicates.near_duplicate_vectors(table).collect()}
    assert found == {i: (counts[i], c) for i, c in expected.items()} | {i: (0, i) for i in range(100, 105)}


def test_main_text_of_pages(spark):
    page = (
        '<html><head><title>No</title></head><body><nav><a href="/">Menu</a></nav><div class="cookie-notice">Accept</div>'
        "<article><h1>A &amp; B</h1><p>One\n <b>two</b><p>Three<div class='comments'><p>First!</p></div></article><footer>End</footer>"
    )
    plain = '<body><div class="sidebar">Side</div><div id="text"><p>Only text</p></div><ul><li><a href="/x">Link</a></ul></body>'
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", page.replace("Three", "")), (3, "http://b.example/", plain), (4, None, None), (5, "", "")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {1: "A & B\nOne two\nThree", 2: "A & B\nOne two", 3: "Only text", 4: "", 5: ""}


def test_main_text_under_layout_classes(spark):
    # Made-up pages with class names as blog themes set them.
    page = (
        '<html class="no-cookies"><body class="right-sidebar"><main id="nav-main"><article class="post comments-open"><p>Text</p>'
        '<figure><img src="a.png"><figcaption>Caption</figcaption></figure><div class="comments"><p>First!</p></div></article></main>'
        '<div class="sidebar">Side</div>'
    )
    plain = '<body class="no-sidebar"><div><p>Only text</p></div><div class="sidebar">Side</div>'
    rows = [(1, "http://a.example/1", page), (2, "http://b.example/", plain)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row.page_id: row.text for row in found} == {1: "Text\nCaption", 2: "Only text"}


def test_shards_hold_every_sequence_once(spark, tmp_dir, texts):
    for count in (1, 2, 5, 4097):
        assert sorted(token_shards.permute(np.arange(count), count, 9)) == list(range(count))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    files = token_shards.write_token_shards(documents(spark, texts), f"{tmp_dir}/shards", ranks, length=64, per_shard=32).collect()
    tokens = [np.fromfile(row.file, "<u2") for row in sorted(files, key=lambda row: row.shard)]
    assert [len(part) for part in tokens[:-1]] == [64 * 32] * (len(files) - 1)
    assert [row.first_place for row in sorted(files, key=lambda row: row.shard)] == [32 * i for i in range(len(files))]
    assert (np.concatenate(tokens) == 50256).sum() >= sum(bool(text) for text in texts)


def test_licences_are_inherited(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print()"), ("a/b/y.py", "# Licensed under the Apache License, Version 2.0."),
        ("z.py", ""), ("a/w.py", None),
    ]
    found = licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {row.path: (row.licence, row.found_in) for row in found} == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.py": ("MIT", "a/LICENSE"), "a/b/y.py": ("Apache-2.0", "a/b/y.py"), "z.py": (None, None), "a/w.py": ("MIT", "a/LICENSE"),
    }


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(60, 90)] + [(95, 95), (99, 98), (98, 99)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 50 for i in [50, *range(60, 90)]}, 98: 98, 99: 98}


def test_empty_tables(spark, tmp_dir):
    none = documents(spark, ["x"]).where(F.lit(False))
    model = language.fit_language_model(none.withColumn("lang", F.lit("aa")))
    results = [
        near_duplicates.near_duplicates(none), repeated_passages.remove_repeated_passages(none), language.predict_language(none, model),
        personal_data.redact(none), sentence_pieces.encode_and_check(none, sentence_pieces.default_piece_model()),
        embedding_duplicates.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        licences.scan_licences(none.withColumn("path", F.col("text"))),
        decontamination.find_benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")),
        token_shards.write_token_shards(none, f"{tmp_dir}/none", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_tokens_that_no_text_has(spark):
    model = sentence_pieces.default_piece_model()
    space, half, letter = (int(model.byte_ids[code]) for code in (0x20, 0xE9, 0x41))
    rows = spark.createDataFrame([(1, None), (2, []), (3, [space, half]), (4, [space, letter])], "n int, token_ids array<int>")
    decoded = sentence_pieces.decode_tokens(rows, model).orderBy("n")
    assert [row["decoded"] for row in decoded.collect()] == [None, "", "�", "A"]
