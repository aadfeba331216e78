"""Boosted trees on daily temperatures and their ranking measure."""

from __future__ import annotations

import os
import random
from datetime import date, timedelta

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from corvid.operators.stats import area_under_roc
from corvid.plans import warmer_tomorrow
from corvid.plans.tmax_gaps import complete_tmax_series
from corvid.plans.warmer_tomorrow import fit_warmer_tomorrow
from corvid.sources.tables import read_table


@pytest.fixture(scope="module")
def tmax(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "tmax_daily")


def test_area_under_roc_counts_all_pairs(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.random() < 0.4, rng.choice([0.0, -0.0, 1.0, 2.5, rng.gauss(0, 1)])) for _ in range(400)]
    odd = [("a", None, 1.0), ("a", True, None), ("only true", True, 3.0)]
    found = area_under_roc(spark.createDataFrame(rows + odd, "key string, label boolean, score double"), "label", "score", ["key"])
    result = {row.key: row for row in found.collect()}
    for key in "ab":
        true, false = ([score for k, label, score in rows if k == key and label is wanted] for wanted in (True, False))
        wins = sum((t > f) + (t == f) / 2 for t in true for f in false)
        assert (result[key].positives, result[key].negatives) == (len(true), len(false))
        assert result[key].auc == pytest.approx(wins / len(true) / len(false), abs=1e-12)
    assert tuple(result["only true"]) == ("only true", 1, 0, None)
    turned = area_under_roc(spark.createDataFrame(rows, "key string, label boolean, score double").withColumn("score", -F.col("score")), "label", "score", ["key"])
    assert all(row.auc == pytest.approx(1 - result[row.key].auc) for row in turned.collect())


def test_area_under_roc_without_rows(spark):
    empty = spark.createDataFrame([], "label boolean, score double")
    assert [tuple(row) for row in area_under_roc(empty, "label", "score").collect()] == [(0, 0, None)]


def test_warmer_tomorrow_beats_the_majority(spark, tmax, tmp_dir):
    fitted = fit_warmer_tomorrow(tmax, f"{tmp_dir}/warmer")
    metrics = fitted.metrics.first()
    share = fitted.held_out.agg(F.avg(F.col("warmer").cast("int"))).first()[0]
    assert metrics.n >= 1000 and metrics.auc >= 0.55 and metrics.accuracy > max(share, 1 - share)
    again = PipelineModel.load(f"{tmp_dir}/warmer/model").transform(tmax.dropDuplicates(["station", "date"]))
    kept = again.select("station", "date", F.col("prediction").cast("boolean").alias("guess")).join(fitted.held_out, ["station", "date"])
    assert kept.count() == metrics.n and kept.where("guess <> (score > 0.5)").count() == 0


def test_trees_grow_on_few_even_partitions(spark, tmax, tmp_dir, monkeypatch):
    """However many partitions a shuffle leaves, boosting starts about one task per core."""
    sizes = []

    def note_sizes(pipeline, rows):
        sizes.extend(row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect())
        raise InterruptedError

    monkeypatch.setattr(Pipeline, "fit", note_sizes)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        with pytest.raises(InterruptedError):
            fit_warmer_tomorrow(tmax, f"{tmp_dir}/even")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 1.2 * min(sizes)


def test_gaps_are_filled_from_what_is_around_them(spark, tmax, tmp_dir):
    days = tmax.dropDuplicates(["station", "date"])
    taken = days.where(F.crc32(F.concat("station", F.col("date").cast("string"))) % 10 == 3).select("station", "date", F.col("tmax").alias("taken"))
    found = complete_tmax_series(days.join(taken, ["station", "date"], "anti"), f"{tmp_dir}/gaps")
    series = found.series.cache()
    both = series.join(taken, ["station", "date"]).where("tmax IS NULL")
    r2 = both.select((1 - F.sum((F.col("taken") - F.col("filled_tmax")) ** 2) / F.count("*") / F.var_pop("taken")).alias("r2")).first().r2
    metrics = found.metrics.first()
    assert r2 >= 0.7 and metrics.r2 >= 0.7
    # Boosting ends before its last round, as more trees no longer help.
    assert 1 <= metrics.rounds < 100
    assert series.where("filled_tmax IS NULL OR tmax <> filled_tmax").count() == 0
    spans = series.groupBy("station").agg((F.datediff(F.max("date"), F.min("date")) + 1 - F.count("*")).alias("missing"))
    assert spans.where("missing <> 0").count() == 0


def test_series_without_gaps(spark, tmp_dir):
    rows = [("A", date(2024, 2, 27) + timedelta(n), 1.0, 2.0, 3.0, float(n)) for n in range(4)] + [("B", date(2024, 1, 1), None, None, None, 5.5)]
    tmax = spark.createDataFrame(rows, "station string, date date, latitude float, longitude float, elevation float, tmax float")
    found = complete_tmax_series(tmax, f"{tmp_dir}/whole")
    assert found.model is None
    assert {tuple(row) for row in found.series.collect()} == {(row[0], row[1], row[5], row[5]) for row in rows}
