"""Personal data in long lists of numbers.  All numbers are made up for the test."""

from __future__ import annotations

import re
import time

from pyspark.sql import functions as F

from corvid.llm.personal_data import _proposed, exact_spans, proposal_shapes


def test_long_lists_of_numbers(spark):
    def listing(n):
        return ", ".join(f"+49 30 {number:07d}" if number % 3 else f"é{number:06d}" for number in range(n))

    texts = [listing(n) for n in (0, 1, 127, 128, 129, 20_000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    started = time.monotonic()
    found = {row.n: [(span.kind, span.start, span.end) for span in row.spans] for row in rows.select("n", exact_spans(rows.text).alias("spans")).collect()}
    assert time.monotonic() - started < 60
    for n, text in enumerate(texts):
        assert found[n] == [("phone", match.start(), match.end()) for match in re.finditer(r"\+[0-9 ]+", text)]


def test_context_of_proposals(spark):
    text = "".join(f"é call {number:09d};x " for number in range(1500)) + "tel (030) 555-0142"
    (row,) = spark.createDataFrame([(text,)], "text string").select(_proposed(F.col("text")).alias("spans")).collect()
    assert len(row.spans) == 1501
    for span in row.spans:
        assert span.hit == text[span.start : span.end]
        assert span.before == text[max(0, span.start - 24) : span.start] and span.after == text[span.end : span.end + 2]


def test_every_proposal_is_learned_from(spark):
    # Made-up numbers, more of them than one would pick for a sample.
    found = spark.range(50_000).selectExpr(
        "id AS row", "5 AS rank", "'number' AS kind", "0 AS start", "12 AS end", "'555 010 0199' AS hit", "'call ' AS before", "'' AS after",
        "double(id = 7) AS label",
    )
    shapes = proposal_shapes(found).groupBy("label").sum("weight")
    assert {row[0]: row[1] for row in shapes.collect()} == {0.0: 49_999, 1.0: 1}
