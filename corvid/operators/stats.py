"""Whole-table statistics as single aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.operators.slices import before_slice, in_slices


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``n, r, r2``: population Pearson correlation of x and y.

    ``r = covar_pop / (stddev_pop(x) * stddev_pop(y))``; NULL when fewer than
    two rows or a column is constant (no division by zero under ANSI mode).
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    cx = F.col(x).cast("double")
    cy = F.col(y).cast("double")
    r = F.try_divide(F.covar_pop(cx, cy), F.stddev_pop(cx) * F.stddev_pop(cy))
    out = pairs.agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
    r_clean = F.when((F.col("n") >= 2) & F.col("r").isNotNull() & ~F.isnan("r"), F.col("r"))
    return out.select("n", r_clean.alias("r"), (r_clean * r_clean).alias("r2"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row ``n, slope, intercept`` of the least-squares line y = slope x +
    intercept over rows with both values; NULL slope and intercept when
    fewer than two rows or x is constant."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
    )


def regression_metrics(predictions: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row ``r2, rmse, n`` over rows with a label and a prediction."""
    p = predictions.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    agg = p.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    return agg.select(
        (F.lit(1.0) - F.try_divide(F.col("_sse") / F.col("n"), F.col("_var"))).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "n",
    )


def classification_accuracy(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row ``accuracy, n``: share of rows whose prediction equals the label."""
    hit = F.when(F.col(label) == F.col(predicted), 1.0).otherwise(0.0)
    return predictions.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("n"))


def area_under_roc(scored: DataFrame, label: str, score: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per key ``positives, negatives, auc``: among all pairs of a row with a true and a row
    with a false ``label``, the share in which the first has the greater ``score``, equal
    scores counting half.  ``auc`` is null where there is no pair; rows without a label or a
    score are left out.  Without ``keys`` there is always one row.

    Pairs are counted, not formed: a score's true rows each win over all false rows of
    smaller scores.  Rows are first counted per score, then false ones are summed up in the
    order of scores, slice by slice, so that no task needs all scores.
    """
    keys = list(keys)
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    true = F.col(label).cast("boolean")
    # Adding 0 turns -0.0 into 0.0, which is an equal score.
    counts = rows.groupBy(*keys, (F.col(score).cast("double") + 0.0).alias("_score")).agg(F.count_if(true).alias("_p"), F.count_if(~true).alias("_n"))
    below = Window.partitionBy(*keys, "slice").orderBy("_score").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("_p") * (F.coalesce(F.sum("_n").over(below), F.lit(0)) + F.col("_n") / 2)
    sliced = in_slices(counts, keys, ["_score"]).withColumn("_won", won)
    slices = sliced.groupBy(*keys, "slice").agg(F.sum("_won").alias("_won"), F.sum("_p").alias("_p"), F.sum("_n").alias("_n"))
    total = slices.withColumn("_won", F.col("_won") + F.col("_p") * before_slice("_n", keys).cast("double")).groupBy(*keys)
    sums = total.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("_p", "_n", "_won")])
    pairs = F.col("_p").cast("double") * F.col("_n")
    return sums.select(*keys, F.col("_p").alias("positives"), F.col("_n").alias("negatives"), F.try_divide("_won", pairs).alias("auc"))
