"""Readers, writers and stores on small files; metrics against Spark's
evaluators."""

from __future__ import annotations

import gzip
import math
import os

from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from corvid.operators.stats import classification_accuracy, regression_metrics
from corvid.plans import text
from corvid.sources import files, store


def test_read_lines_plain_and_gzip(spark, tmp_dir):
    with open(f"{tmp_dir}/a.txt", "w", encoding="utf-8") as fh:
        fh.write("one two\nthree\n")
    with gzip.open(f"{tmp_dir}/b.txt.gz", "wt", encoding="utf-8") as fh:
        fh.write("two two\n")
    lines = files.read_lines(spark, tmp_dir, partitions=4)
    assert lines.rdd.getNumPartitions() == 4
    got = {r["word"]: r["n"] for r in text.word_count_raw(lines.withColumnRenamed("value", "text")).collect()}
    assert got == {"one": 1, "two": 3, "three": 1}


def test_write_lines_joins_fields(spark, tmp_dir):
    df = spark.createDataFrame([("a", 1), ("b", 22)], "word string, n bigint")
    files.write_lines(df, f"{tmp_dir}/out", sep="\t")
    assert sorted(r["value"] for r in spark.read.text(f"{tmp_dir}/out").collect()) == ["a\t1", "b\t22"]
    odd = spark.createDataFrame([('say "hi"', 3, None)], "word string, n bigint, note string")
    files.write_lines(odd, f"{tmp_dir}/arrays", style="json_array")
    assert [r["value"] for r in spark.read.text(f"{tmp_dir}/arrays").collect()] == ['["say \\"hi\\"",3,null]']


def test_keyed_store_append_and_read(spark, tmp_dir):
    rows = spark.createDataFrame([("h", "2"), ("h", "1"), ("g", "3")], "host string, id string")
    path = f"{tmp_dir}/store"
    store.append_store(rows, "parquet", partitions=2, sort_by=("host", "id"), path=path)
    store.append_store(rows, "parquet", path=path)
    back = store.read_store(spark, "parquet", path=path)
    assert back.count() == 6
    assert sorted(tuple(r) for r in back.distinct().collect()) == [("g", "3"), ("h", "1"), ("h", "2")]


def test_views_and_literal_tables(spark):
    seed = store.from_rows(spark, [(1, "x"), (2, "y")], "k int, v string")
    seed.createOrReplaceTempView("corvid_seed")
    view = store.define_view(spark, "corvid_seed_big", "SELECT k, v FROM corvid_seed WHERE k > 1")
    assert [tuple(r) for r in spark.table("corvid_seed_big").collect()] == [(2, "y")] == [tuple(r) for r in view.collect()]
    done = store.drop_tables(spark, views=["corvid_seed_big", "corvid_seed_big"])
    assert [d[2] for d in done] == [True, False]


def test_random_table_is_uniform_and_reproducible(spark):
    df = store.random_table(spark, 20000, ["u"], -1.0, 1.0, seed=3)
    lo, hi, mean = df.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert -1.0 <= lo < -0.99 and 0.99 < hi < 1.0 and abs(mean) < 0.03
    assert sorted(df.collect()) == sorted(store.random_table(spark, 20000, ["u"], -1.0, 1.0, seed=3).repartition(5).collect())


def test_metrics_match_spark_evaluators(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 3.0), (None, 1.0)]
    pred = spark.createDataFrame(rows, "label double, prediction double")
    ours = regression_metrics(pred, "label").collect()[0]
    kept = pred.dropna()
    r2 = RegressionEvaluator(labelCol="label", metricName="r2").evaluate(kept)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(kept)
    assert ours["n"] == 4 and math.isclose(ours["r2"], r2) and math.isclose(ours["rmse"], rmse)
    cls = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (2.0, 2.0)], "label double, prediction double")
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(cls)
    assert math.isclose(classification_accuracy(cls, "label", "prediction").collect()[0]["accuracy"], acc)


def test_read_filtered_keeps_only_matching_lines(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/csv")
    with open(f"{tmp_dir}/csv/part.csv", "w", encoding="utf-8") as fh:
        fh.write("CA1,20230101,TMAX,10,,,S,\nUS1,20230101,TMAX,20,,,S,\nCA2,20230101,TMIN,5,,X,S,\nbad,line\n")
    from corvid.sources.tables import WEATHER_SCHEMA

    df = files.read_filtered(
        spark, f"{tmp_dir}/csv", WEATHER_SCHEMA, F.col("qflag").isNull() & F.col("station").startswith("CA"),
        ["station", "value"],
    )
    assert [tuple(r) for r in df.collect()] == [("CA1", 10)]


def test_work_paths_live_under_the_shared_folder(spark):
    from corvid.session import shared_root, work_path

    root = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert shared_root(spark) == root
    assert first.startswith(f"{root}/corvid/job-") and second.startswith(f"{root}/corvid/job-")
    assert first != second
