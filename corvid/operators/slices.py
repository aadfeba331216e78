"""Sorted rows cut into slices, for running sums over groups of any size.

A window over a whole group puts the group into one task.  Here rows are sorted over all
tasks instead, each task's share of a group is a slice, and what comes before a slice is
the sum over the few slices ahead of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import work_path


def in_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "slice") -> DataFrame:
    """``df`` with the number of its slice; slices follow one another in the order of
    ``keys`` and ``order``, and equal rows are never parted."""
    return df.repartitionByRange(*keys, *order).withColumn(name, F.spark_partition_id())


def stored_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """:func:`in_slices`, written down, so that all later steps see the same borders."""
    path = work_path(df.sparkSession, "slices")
    cut = in_slices(df, keys, order)
    cut.write.parquet(path)
    return df.sparkSession.read.schema(cut.schema).parquet(path)


def before_slice(column: str, keys: Sequence[str]) -> Column:
    """The sum of ``column`` over the group's earlier slices, on a table of one row per
    slice."""
    ahead = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(ahead), F.lit(0))


def join_slices(rows: DataFrame, slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` of the given ``slices``, with the further columns of those.  Null keys are keys
    like others."""
    same = F.col("_rows.slice") == F.col("_slices.slice")
    for key in keys:
        same &= F.col(f"_rows.{key}").eqNullSafe(F.col(f"_slices.{key}"))
    further = [F.col(f"_slices.{name}") for name in slices.columns if name not in (*keys, "slice")]
    return rows.alias("_rows").join(slices.alias("_slices"), same).select("_rows.*", *further)
