"""Filters leave clean documents alone.  All texts are made up for the test."""

from __future__ import annotations

from corvid.llm.decontamination import find_benchmark_passages, without_benchmark_passages
from corvid.llm.language import fit_language_model, keep_identified

LONG = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def test_short_benchmark_texts_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "An answer in many words"), (2, f"so {LONG} it goes"), (3, None), (4, "answer")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "answer"), (8, LONG), (9, "in many words"), (10, None)], "item_id long, text string")
    assert {row.doc_id for row in without_benchmark_passages(docs, benchmark).collect()} == {1, 3, 4}
    found = {(row.doc_id, row.item_id) for row in find_benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 7), (4, 7), (1, 9), (2, 8)}


def test_texts_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, "12 34!", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    assert {row.doc_id for row in keep_identified(docs, fit_language_model(docs)).collect()} == {1, 4}
