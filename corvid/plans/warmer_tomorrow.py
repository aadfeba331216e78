"""Will the next day be warmer?  How well single features rank days by that, and boosted
classification trees that learn it from the readings up to a day."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Binarizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.stats import area_under_roc, classification_accuracy
from corvid.plans.colour import split_column
from corvid.plans.common import spread_for_fit
from corvid.plans.temperature import SEED, TRAIN_FRACTION, distinct_days
from corvid.session import ensure_checkpoint_dir, work_path
from corvid.sources.tables import read_table

ROUNDS = 100
DEPTH = 5
SIGNALS = ["day_of_year", "latitude", "longitude", "elevation", "tmax", "yesterday_tmax"]

_DAYS = "PARTITION BY station ORDER BY unix_date(date) RANGE BETWEEN"
# Each reading beside those of the days around it, null where a day has none.
NEIGHBOUR_DAYS_SQL = f"""
SELECT *,
  dayofyear(date) AS day_of_year,
  max(tmax) OVER ({_DAYS} 1 PRECEDING AND 1 PRECEDING) AS yesterday_tmax,
  max(tmax) OVER ({_DAYS} 1 FOLLOWING AND 1 FOLLOWING) AS tomorrow_tmax
FROM __THIS__
"""
# What a day's own and earlier readings say: its change since the day before, and how far
# it stands above its last week and month.
TREND_SQL = f"""
SELECT *,
  coalesce(tmax - yesterday_tmax, 0) AS change,
  tmax - avg(tmax) OVER ({_DAYS} 6 PRECEDING AND CURRENT ROW) AS above_week,
  tmax - avg(tmax) OVER ({_DAYS} 29 PRECEDING AND CURRENT ROW) AS above_month
FROM __THIS__
"""
FEATURES = ["day_of_year", "latitude", "longitude", "elevation", "tmax", "change", "above_week", "above_month"]

WARMER_TOMORROW_SIGNALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tmax_daily),
cases AS (
  SELECT dayofyear(a.date) AS day_of_year, a.latitude, a.longitude, a.elevation, a.tmax, b.tmax AS yesterday_tmax, c.tmax > a.tmax AS warmer
  FROM t a
  JOIN t b ON a.station = b.station AND b.date = a.date - INTERVAL 1 DAY
  JOIN t c ON a.station = c.station AND c.date = a.date + INTERVAL 1 DAY
),
long AS (
  SELECT unnest(['day_of_year', 'latitude', 'longitude', 'elevation', 'tmax', 'yesterday_tmax']) AS feature,
         unnest([CAST(day_of_year AS DOUBLE), latitude, longitude, elevation, tmax, yesterday_tmax]) AS value, warmer
  FROM cases
),
ranked AS (
  SELECT feature, warmer,
         rank() OVER (PARTITION BY feature ORDER BY value) + (count(*) OVER (PARTITION BY feature, value) - 1) / 2.0 AS place
  FROM long WHERE value IS NOT NULL
),
sums AS (
  SELECT feature, count(*) FILTER (WHERE warmer) AS warmer, count(*) FILTER (WHERE NOT warmer) AS others,
         CAST(sum(place) FILTER (WHERE warmer) AS DOUBLE) AS places
  FROM ranked GROUP BY feature
)
SELECT feature, warmer, others,
       CASE WHEN warmer > 0 AND others > 0 THEN (places - warmer * (warmer + 1) / 2.0) / (CAST(warmer AS DOUBLE) * others) END AS auc
FROM sums
"""


def warmer_tomorrow_signals(tmax: DataFrame) -> DataFrame:
    """``feature, warmer, others, auc`` for each of six features: how well its value alone
    ranks the days that a warmer one follows above the others.

    Counted are days with readings on the day before and after; without any there are 0
    days and no ``auc``.
    """
    days = SQLTransformer(statement=NEIGHBOUR_DAYS_SQL).transform(distinct_days(tmax))
    cases = days.where("yesterday_tmax IS NOT NULL AND tomorrow_tmax IS NOT NULL")
    values = F.map_from_arrays(F.array(*map(F.lit, SIGNALS)), F.array(*[F.col(name).cast("double") for name in SIGNALS]))
    long = cases.select((F.col("tomorrow_tmax") > F.col("tmax")).alias("warmer"), F.explode(values).alias("feature", "value"))
    ranked = area_under_roc(long, "warmer", "value", ["feature"])
    names = tmax.sparkSession.createDataFrame([(name,) for name in SIGNALS], "feature string")
    found = names.join(ranked, "feature", "left")
    return found.select("feature", *[F.coalesce(name, F.lit(0)).alias(out) for name, out in (("positives", "warmer"), ("negatives", "others"))], "auc")


@dataclass
class WarmerTomorrow:
    """A fitted model, its ``held_out`` days with scores, and ``metrics``: one row ``auc,
    accuracy, n``."""

    model: PipelineModel
    held_out: DataFrame
    metrics: DataFrame


def fit_warmer_tomorrow(
    tmax: DataFrame, path: str, threshold: float = 0.0, seed: int = SEED, fraction: float = TRAIN_FRACTION, rounds: int = ROUNDS, depth: int = DEPTH
) -> WarmerTomorrow:
    """Learn whether a day is followed by one that is warmer by more than ``threshold``
    degrees, on a random ``fraction`` of the days with a reading on the next.

    The pipeline derives its features from daily readings and is saved under
    ``path/model``; the scores of the held-out days are stored under ``path/held_out``.
    """
    spark = tmax.sparkSession
    # Boosting cuts its lineage every ten rounds, if it has a folder for that.
    ensure_checkpoint_dir(spark)
    stages = [SQLTransformer(statement=NEIGHBOUR_DAYS_SQL), SQLTransformer(statement=TREND_SQL)]
    cases = distinct_days(tmax)
    for stage in stages:
        cases = stage.transform(cases)
    cases = cases.where("tomorrow_tmax IS NOT NULL").withColumn("rise", F.col("tomorrow_tmax").cast("double") - F.col("tmax"))
    cases = Binarizer(threshold=threshold, inputCol="rise", outputCol="warmer").transform(cases)
    key = F.concat_ws("|", "station", F.col("date").cast("string"))
    cases = cases.withColumn("part", split_column(key, seed, fraction))
    cases = spread_for_fit(cases, tmax.count()).persist(StorageLevel.MEMORY_AND_DISK)
    # The signal is weak: small steps on parts of the days and features keep trees from
    # learning the noise.
    trees = GBTClassifier(
        labelCol="warmer", maxIter=rounds, maxDepth=depth, seed=seed, stepSize=0.03, subsamplingRate=0.3, featureSubsetStrategy="onethird", minInstancesPerNode=60
    )
    try:
        fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees]).fit(cases.where("part = 'train'"))
        scored = fitted.transform(cases.where("part = 'validation'"))
        score = vector_to_array("probability")[1].alias("score")
        scored.select("station", "date", F.col("warmer").cast("boolean").alias("warmer"), score).write.parquet(f"{path}/held_out")
    finally:
        cases.unpersist()
    model = PipelineModel(stages=[*stages, *fitted.stages])
    model.save(f"{path}/model")
    held_out = spark.read.schema("station string, date date, warmer boolean, score double").parquet(f"{path}/held_out")
    right = classification_accuracy(held_out.withColumn("guess", F.col("score") > 0.5), "warmer", "guess")
    metrics = area_under_roc(held_out, "warmer", "score").select("auc").join(right)
    return WarmerTomorrow(model, held_out, metrics)


def run_warmer_tomorrow_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warmer_tomorrow_signals(read_table(spark, tables_dir, "tmax_daily"))


def run_warmer_tomorrow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the held-out days; the log has the model's quality on them."""
    fitted = fit_warmer_tomorrow(read_table(spark, tables_dir, "tmax_daily"), work_path(spark, "warmer_tomorrow"))
    logging.getLogger(__name__).info("warmer tomorrow, held-out days: %s", fitted.metrics.first().asDict())
    return fitted.held_out
