"""Helpers shared by the ``run_*`` jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from corvid.session import work_path

#: Rows in one partition of what a model is fitted on, at most (about).
FIT_ROWS = 1_000_000


def output_path(spark: SparkSession, name: str, output: str | None = None) -> str:
    """``output`` when given, else a fresh folder under the shared root."""
    return output or work_path(spark, name)


def read_back(spark: SparkSession, fmt: str, path: str, schema: str | None = None) -> DataFrame:
    """Read what a job just wrote, so callers get the stored result rather
    than a second evaluation of the whole plan."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    return reader.load(path)


def spread_for_fit(rows: DataFrame, count: int) -> DataFrame:
    """About ``count`` ``rows`` dealt out evenly over the cores.

    Boosting passes over its rows hundreds of times.  In the many small partitions that a
    shuffle leaves, starting the tasks would take longer than their work.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(count / FIT_ROWS)))
