"""Daily maximum temperature models: the reproducible split, the
previous-day join, random-forest training with and without yesterday's
value, scoring a stored model, next-day forecasts and feature importances.

Feature steps are ``SQLTransformer`` stages of the saved pipelines, so a
stored model derives its own features (previous-day join included) when it
is loaded elsewhere.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.grouping import argmax_by
from corvid.operators.stats import regression_metrics
from corvid.plans.colour import split_column
from corvid.session import work_path
from corvid.sources.tables import read_table

SEED = 42
TRAIN_FRACTION = 0.75

# Each reading with its station's tmax of exactly one calendar day earlier;
# readings without one are dropped.
PREVIOUS_DAY_SQL = """
SELECT * FROM (
  SELECT *, max(tmax) OVER (
    PARTITION BY station ORDER BY unix_date(date) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
  ) AS yesterday_tmax
  FROM __THIS__
) WHERE yesterday_tmax IS NOT NULL
"""
DAY_OF_YEAR_SQL = "SELECT *, dayofyear(date) AS day_of_year FROM __THIS__"
SEASONAL_FEATURES = ["day_of_year", "latitude", "longitude", "elevation"]
LAGGED_FEATURES = [*SEASONAL_FEATURES, "yesterday_tmax"]

TMAX_WITH_PREVIOUS_DAY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tmax_daily)
SELECT a.station, a.date, a.latitude, a.longitude, a.elevation, a.tmax, b.tmax AS yesterday_tmax
FROM t a JOIN t b ON a.station = b.station AND b.date = a.date - INTERVAL 1 DAY
"""

TMAX_TRAIN_VALIDATION_SPLIT_SQL = """
WITH t AS (SELECT DISTINCT station, date FROM tmax_daily),
u AS (
  SELECT station, date,
         CAST(('0x' || substr(md5('42:' || station || '|' || CAST(date AS VARCHAR) || ':split'), 1, 13)) AS BIGINT)
           / 4503599627370496.0 AS u
  FROM t
)
SELECT station, date, CASE WHEN u < 0.75 THEN 'train' ELSE 'validation' END AS part FROM u
"""


def distinct_days(tmax: DataFrame) -> DataFrame:
    """One row per (station, date); repeated rows are copies."""
    return tmax.dropDuplicates(["station", "date"])


def tmax_with_previous_day(tmax: DataFrame) -> DataFrame:
    """Readings with ``yesterday_tmax`` attached (the same SQL stage the
    lagged model carries)."""
    joined = SQLTransformer(statement=PREVIOUS_DAY_SQL).transform(distinct_days(tmax))
    return joined.select("station", "date", "latitude", "longitude", "elevation", "tmax", "yesterday_tmax")


def _split_key() -> F.Column:
    return F.concat_ws("|", F.col("station"), F.col("date").cast("string"))


def train_validation_split(tmax: DataFrame, fraction: float = TRAIN_FRACTION, seed: int = SEED) -> DataFrame:
    """``station, date, part`` for each distinct station-day."""
    days = distinct_days(tmax).select("station", "date")
    return days.withColumn("part", split_column(_split_key(), seed, fraction))


def _forest(seed: int, trees: int, depth: int, bins: int) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol="tmax", numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed
    )


@dataclass
class TemperatureModel:
    model: PipelineModel
    metrics: DataFrame
    path: str
    features: list[str]


def fit_temperature_model(
    tmax: DataFrame,
    path: str,
    lagged: bool,
    seed: int = SEED,
    fraction: float = TRAIN_FRACTION,
    trees: int = 80,
    depth: int = 10,
    bins: int = 80,
) -> TemperatureModel:
    """Train the forest on the training part and score the validation part.

    With ``lagged`` the rows are joined to yesterday first and then split;
    the saved pipeline starts with that same join, so it can score raw
    daily tables.  The pipeline is saved to ``path`` (overwriting).
    """
    rows = distinct_days(tmax)
    features = LAGGED_FEATURES if lagged else SEASONAL_FEATURES
    previous = SQLTransformer(statement=PREVIOUS_DAY_SQL)
    if lagged:
        rows = previous.transform(rows)
    rows = rows.withColumn("_part", split_column(_split_key(), seed, fraction))
    train = rows.where(F.col("_part") == "train").drop("_part")
    validation = rows.where(F.col("_part") == "validation").drop("_part")
    stages = [
        SQLTransformer(statement=DAY_OF_YEAR_SQL),
        VectorAssembler(inputCols=features, outputCol="features"),
        _forest(seed, trees, depth, bins),
    ]
    # Tree growing makes several passes over the training rows; keep them
    # (memory, spilling to disk) for the fit only.
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = Pipeline(stages=stages).fit(train)
    finally:
        train.unpersist()
    model = PipelineModel(stages=[previous, *fitted.stages]) if lagged else fitted
    model.write().overwrite().save(path)
    metrics = regression_metrics(fitted.transform(validation), "tmax").select(
        "r2", "rmse", F.col("n").alias("n_validation")
    )
    return TemperatureModel(model, metrics, path, features)


def temperature_model(spark: SparkSession, tables_dir: str, lagged: bool, seed: int = SEED) -> TemperatureModel:
    """A model fitted on ``tmax_daily`` as it is now."""
    tmax = read_table(spark, tables_dir, "tmax_daily")
    name = "tmax_model_lagged" if lagged else "tmax_model_seasonal"
    return fit_temperature_model(tmax, work_path(spark, name), lagged, seed)


def evaluate_saved_model(spark: SparkSession, path: str, tmax: DataFrame) -> DataFrame:
    """``r2, rmse, n`` of the stored pipeline at ``path`` over ``tmax``."""
    model = PipelineModel.load(path)
    scored = model.transform(distinct_days(tmax))
    return regression_metrics(scored, "tmax")


def forecast_next_day(model: PipelineModel, tmax: DataFrame) -> DataFrame:
    """``station, date, prediction`` for the day after each station's latest
    reading.  The forecast row carries a NULL label; the model's own
    previous-day join attaches the latest reading as yesterday."""
    days = distinct_days(tmax)
    latest = argmax_by(days, "station", "date", ["latitude", "longitude", "elevation", "tmax"])
    cols = ["station", "date", "latitude", "longitude", "elevation", "tmax"]
    latest = latest.select(*cols)
    ahead = latest.select(
        "station", F.date_add("date", 1).alias("date"), "latitude", "longitude", "elevation",
        F.lit(None).cast("float").alias("tmax"),
    )
    scored = model.transform(latest.unionByName(ahead)).where(F.col("tmax").isNull())
    return scored.select("station", "date", F.col("prediction").cast("double").alias("prediction"))


def feature_importances(spark: SparkSession, fitted: TemperatureModel) -> DataFrame:
    """``feature, importance`` of the forest, names from the assembler."""
    forest = fitted.model.stages[-1]
    values = forest.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(fitted.features, values)), "feature string, importance double")


def _tmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tmax_daily")


def run_tmax_with_previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tmax_with_previous_day(_tmax(spark, tables_dir))


def run_tmax_train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_validation_split(_tmax(spark, tables_dir))


def run_seasonal_tmax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_model(spark, tables_dir, lagged=False).metrics


def run_lagged_tmax_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_model(spark, tables_dir, lagged=True).metrics


def run_evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = temperature_model(spark, tables_dir, lagged=True).path
    return evaluate_saved_model(spark, path, _tmax(spark, tables_dir))


def run_forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = temperature_model(spark, tables_dir, lagged=True).path
    return forecast_next_day(PipelineModel.load(path), _tmax(spark, tables_dir))


def run_tmax_feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_importances(spark, temperature_model(spark, tables_dir, lagged=True))
