"""One busy key spread over several slices gives the same sums, medians and visits as a plain
loop.  Rows are made up for the test."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from corvid.operators.grouping import steps_to_threshold, summarize_with_median
from corvid.operators.slices import stored_slices
from corvid.operators.stats import area_under_roc
from corvid.plans.weblogs import host_visits


@pytest.fixture(autouse=True)
def many_slices(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def busy(rng, n):
    """A third or more of all rows have one key; some have none."""
    return ["busy" if rng.random() < 0.6 else rng.choice(["a", "b", None]) for _ in range(n)]


def test_a_busy_key_has_many_slices(spark):
    rows = spark.range(4000).selectExpr("'busy' AS key", "id AS at")
    sizes = [row["count"] for row in stored_slices(rows, ["key"], ["at"]).groupBy("slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000


def test_medians(spark):
    rng = random.Random(7)
    rows = [(key, rng.choice([rng.randrange(-900, 900) / 4, 0.25, None])) for key in busy(rng, 3000)]
    table = spark.createDataFrame(rows, "key string, value double")
    found = summarize_with_median(table, "key", "value", stddev="stddev").collect()
    assert len(found) == 4
    for row in found:
        values = [value for key, value in rows if key == row.key and value is not None]
        expected = len(values), statistics.fmean(values), statistics.median(values), statistics.pstdev(values)
        assert (row.n, row.avg, row.median, row.stddev) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize("threshold", [1, 400, 10**9])
def test_steps_to_threshold(spark, threshold):
    rng = random.Random(threshold)
    days = {(key, day) for day, key in enumerate(busy(rng, 2000))}
    rows = [(key, day, rng.choice([0, 1, 3, -2, None])) for key, day in days]
    found = steps_to_threshold(spark.createDataFrame(rows, "key string, day long, rain long"), "key", "day", "rain", threshold)
    expected = set()
    for key in {row[0] for row in rows}:
        total, hit = 0, (None, None)
        for step, (_, day, rain) in enumerate(sorted((row for row in rows if row[0] == key), key=lambda row: row[1]), 1):
            total += rain or 0
            if total >= threshold:
                hit = step, day
                break
        expected.add((key, *hit))
    assert {tuple(row) for row in found.collect()} == expected


def test_visits(spark):
    rng = random.Random(5)
    start, at, lines, expected = datetime(2024, 7, 1), 0, [], []
    for visit in range(1, 120):
        times = [at := at + rng.randrange(0, 1801) for _ in range(rng.randrange(1, 30))]
        expected.append(("busy", visit, start + timedelta(seconds=times[0]), start + timedelta(seconds=times[-1]), len(times), 2 * len(times)))
        lines += times
        at += 1801
    stamps = [(start + timedelta(seconds=at)).strftime("%d/%b/%Y:%H:%M:%S") for at in lines]
    table = spark.createDataFrame([(f'busy - - [{stamp} -0400] "GET /x HTTP/1.0" 200 2', "file") for stamp in stamps], "line string, log_file string")
    assert sorted(map(tuple, host_visits(table.orderBy(F.rand(1))).collect())) == expected


def test_ranking_measure(spark):
    rng = random.Random(9)
    rows = [(rng.random() < 0.3, rng.randrange(400) / 7) for _ in range(1500)]
    true, false = ([score for label, score in rows if label is wanted] for wanted in (True, False))
    wins = sum((t > f) + (t == f) / 2 for t in true for f in false)
    (row,) = area_under_roc(spark.createDataFrame(rows, "label boolean, score double"), "label", "score").collect()
    assert row.auc == pytest.approx(wins / len(true) / len(false), abs=1e-12)
