"""Least-squares line through "x y" point messages (batch form; the
streaming form is :mod:`corvid.streaming.points`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.fields import point_xy
from corvid.operators.stats import linear_fit
from corvid.sources.tables import read_table

_WS = r"[ \t\n\r\f\v]"
_NUM = r"[+-]?[0-9]+(\.[0-9]+)?"
BATCH_LINEAR_FIT_SQL = rf"""
WITH p AS (
  SELECT CAST(regexp_extract(decode(value), '^{_WS}*({_NUM}){_WS}+({_NUM}){_WS}*$', 1) AS DOUBLE) AS x,
         CAST(regexp_extract(decode(value), '^{_WS}*({_NUM}){_WS}+({_NUM}){_WS}*$', 3) AS DOUBLE) AS y
  FROM point_messages
  WHERE regexp_matches(decode(value), '^{_WS}*({_NUM}){_WS}+({_NUM}){_WS}*$')
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM p
"""


def points(messages: DataFrame, value: str = "value", truncate: bool = False) -> DataFrame:
    """``x, y`` of every valid message (others are dropped).

    With ``truncate`` the numbers are cut toward zero to whole values, as a
    reader that casts the text to integers would.
    """
    x, y = point_xy(messages[value])
    if truncate:
        x, y = (F.signum(c) * F.floor(F.abs(c)) for c in (x, y))
    return messages.select(x.alias("x"), y.alias("y")).where("x IS NOT NULL")


def batch_linear_fit(messages: DataFrame) -> DataFrame:
    """``n, slope, intercept`` over all valid messages."""
    return linear_fit(points(messages), "x", "y")


def run_batch_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_linear_fit(read_table(spark, tables_dir, "point_messages", ["value"]))
