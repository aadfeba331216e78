"""Unbroken series of daily maximum temperatures: days without a reading get an estimate
from boosted regression trees."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.stats import regression_metrics
from corvid.plans.temperature import SEED, distinct_days
from corvid.session import ensure_checkpoint_dir, work_path
from corvid.sources.store import uniform_column
from corvid.sources.tables import read_table

ROUNDS = 100
DEPTH = 5
#: Of the readings, the share that decides when boosting ends, and the share that measures
#: the estimates.
STOPPING_SHARE = 0.1
TESTING_SHARE = 0.1
FEATURES = ["between", "before", "after", "days_since", "days_until", "elsewhere", "day_of_year", "latitude", "longitude", "elevation"]


def unbroken_days(tmax: DataFrame) -> DataFrame:
    """``station, date`` of every calendar day from a station's first reading to its last,
    with ``tmax`` (null without a reading) and the station's position."""
    days = distinct_days(tmax)
    span = days.groupBy("station").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    every = span.select("station", F.explode(F.sequence("first", "last")).alias("date"))
    position = Window.partitionBy("station").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = every.join(days, ["station", "date"], "left")
    return joined.select("station", "date", "tmax", *[F.last(name, True).over(position).alias(name) for name in ("latitude", "longitude", "elevation")])


def with_surroundings(days: DataFrame) -> DataFrame:
    """Each day with its station's nearest readings before and after it, their distance in
    days, the value on the line between them, and ``elsewhere``: how far other stations
    stand above their own lines that day.  A day's own reading is in none of them, so they mean the
    same for days with and without one."""
    in_order = Window.partitionBy("station").orderBy("date")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    later = in_order.rowsBetween(1, Window.unboundedFollowing)
    reading = F.when(F.col("tmax").isNotNull(), F.struct(F.col("tmax").cast("double").alias("tmax"), "date"))
    near = days.withColumn("_a", F.last(reading, True).over(earlier)).withColumn("_b", F.first(reading, True).over(later))
    since, until = F.datediff("date", "_a.date"), F.datediff("_b.date", "date")
    before, after = F.coalesce("_a.tmax", "_b.tmax"), F.coalesce("_b.tmax", "_a.tmax")
    between = F.coalesce(before + (after - before) * since / (since + until), before)
    known = near.select(
        *days.columns, before.alias("before"), after.alias("after"), between.alias("between"), F.coalesce(since, until).cast("double").alias("days_since"),
        F.coalesce(until, since).cast("double").alias("days_until"), F.dayofyear("date").alias("day_of_year"),
    )
    above = F.col("tmax") - F.col("between")
    by_day = known.groupBy("date").agg(F.sum(above).alias("_sum"), F.count(above).alias("_n"))
    own, others = F.coalesce(above, F.lit(0.0)), F.col("_n") - F.when(above.isNotNull(), 1).otherwise(0)
    elsewhere = F.coalesce(F.try_divide(F.col("_sum") - own, others), F.lit(0.0))
    return known.join(by_day, "date").withColumn("elsewhere", elsewhere).drop("_sum", "_n")


@dataclass
class CompleteSeries:
    """The ``series`` (``station, date, tmax, filled_tmax``), the fitted ``model`` and
    ``metrics``: one row ``r2, rmse, n, rounds`` for readings that the model never saw.  Both
    are None where no day was missing."""

    series: DataFrame
    model: PipelineModel | None
    metrics: DataFrame | None


def complete_tmax_series(tmax: DataFrame, path: str, seed: int = SEED, rounds: int = ROUNDS, depth: int = DEPTH) -> CompleteSeries:
    """Fill the days without a reading.

    Trees are added until one more round no longer lowers the error on readings set aside
    for that, up to ``rounds``.  Days and model are stored under ``path``.
    """
    spark = tmax.sparkSession
    ensure_checkpoint_dir(spark)
    with_surroundings(unbroken_days(tmax)).write.parquet(f"{path}/days")
    days = spark.read.parquet(f"{path}/days")
    if days.where("tmax IS NULL").isEmpty():
        return CompleteSeries(days.select("station", "date", "tmax", F.col("tmax").cast("double").alias("filled_tmax")), None, None)

    drawn = uniform_column(seed, F.concat_ws("|", "station", F.col("date").cast("string")), "part")
    readings = days.where("tmax IS NOT NULL AND between IS NOT NULL").fillna(0.0, ["latitude", "longitude", "elevation"]).withColumn("drawn", drawn)
    trees = GBTRegressor(
        labelCol="tmax", predictionCol="estimate", maxIter=rounds, maxDepth=depth, seed=seed, validationIndicatorCol="stopping", validationTol=0.0, minInstancesPerNode=5
    )
    pipeline = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees])
    learning = readings.where(F.col("drawn") >= TESTING_SHARE).withColumn("stopping", F.col("drawn") < TESTING_SHARE + STOPPING_SHARE)
    learning.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(learning)
    finally:
        learning.unpersist()
    model.save(f"{path}/model")
    tested = regression_metrics(model.transform(readings.where(F.col("drawn") < TESTING_SHARE)), "tmax", "estimate")
    filled: Column = F.coalesce(F.col("tmax").cast("double"), "estimate")
    estimated = model.transform(days.fillna(0.0, [*FEATURES]))
    series = estimated.select("station", "date", "tmax", filled.alias("filled_tmax"))
    return CompleteSeries(series, model, tested.withColumn("rounds", F.lit(model.stages[-1].getNumTrees)))


def run_complete_tmax_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken series; the log has the quality of the estimates."""
    found = complete_tmax_series(read_table(spark, tables_dir, "tmax_daily"), work_path(spark, "tmax_gaps"))
    if found.metrics is not None:
        logging.getLogger(__name__).info("estimates of held-out readings: %s", found.metrics.first().asDict())
    return found.series
