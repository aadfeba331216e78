"""Stored tables, row numbers, and connected components of a link table by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.session import work_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that what follows
    neither repeats the work nor depends on an executor's local files.  ``options`` are
    those of the writer."""
    spark: SparkSession = df.sparkSession
    path = work_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``doc`` (a struct of the columns of ``df``) and ``row``, a number that no two rows
    share.  Ids may be null or come again; joins on ``row`` still meet the right row.
    Stored, as the numbers could change if they were made anew."""
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the least node it can reach, for every node of ``links``
    (columns ``a`` and ``b``, any integers, repeats and loops allowed).

    Each round hangs the larger neighbours of every node on the least node it
    knows, first from the side of the small ends and then from the large ones,
    until every link points at its component's least node.  Minima are summed
    up before the shuffle, so a node with very many links is no burden.
    """
    known = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    known = stored(known, "links")
    while True:
        both = known.unionAll(known.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        outward = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        low = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(low, "a").where("b <> low").select("b", "low").toDF("a", "b")
        pointed = low.toDF("a", "b").unionAll(inward).distinct()
        pointed = stored(pointed, "links")
        # Done when every node has one link, to a node that has none itself.
        heads = pointed.select(F.col("b").alias("a")).distinct()
        unsettled = pointed.groupBy("a").agg(F.count("*").alias("n")).join(heads.withColumn("head", F.lit(True)), "a", "left")
        if unsettled.where("n > 1 or head").isEmpty():
            return pointed.toDF("node", "component").unionAll(heads.select(F.col("a").alias("node"), F.col("a").alias("component")))
        known = pointed
