"""Keyed stores, catalog tables and small literal tables.

A "keyed store" is any Spark data source addressed by format and options
(a Cassandra or JDBC table, or Parquet files).  Connectors that are not on
the class path are simply not usable; the functions take the format name so
that the same job runs against Parquet in tests.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_store(spark: SparkSession, fmt: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Scan a table of a keyed store, e.g. ``read_store(spark, "parquet", path=...)``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load()


def append_store(
    df: DataFrame,
    fmt: str,
    partitions: int | None = None,
    sort_by: Sequence[str] = (),
    **options,
) -> None:
    """Append rows to a keyed store in parallel.

    ``partitions`` spreads uneven input (e.g. large gzip files, each one task)
    over that many writers with a round-robin shuffle; ``sort_by`` orders
    rows within each writer by the store's key.
    """
    if partitions:
        df = df.repartition(partitions)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.format(fmt).mode("append").options(**options).save()


def upsert_by_key(
    base: DataFrame, updates: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Merge ``updates`` into ``base``: per key keep the row that is greatest
    by ``order`` (e.g. newest crawl first).

    Last-write-wins is decided by the row's own ordering columns, so applying
    the same rows again, in any order or batch split, gives the same table.
    All columns of the winning row are kept; remaining ties go to the row
    whose remaining columns are greatest, which keeps the result stable.
    """
    rows = base.unionByName(updates)
    value_cols = [c for c in rows.columns if c not in keys]
    ordering = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in value_cols],
    )
    winner = rows.groupBy(*keys).agg(F.max(ordering).alias("_w"))
    return winner.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """A database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def load_table(
    spark: SparkSession,
    name: str,
    df: DataFrame,
    ddl: str,
    fmt: str = "parquet",
) -> int:
    """Drop, re-create with declared column types and bulk-load a table.

    ``ddl`` is the column list, e.g. ``"custid STRING, amount DECIMAL(7,2)"``.
    Rows are inserted by position after a cast to the declared types.
    Returns the stored row count.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING {fmt}")
    target = spark.table(name).schema
    cast = df.select(
        *[F.col(src).cast(f.dataType).alias(f.name) for src, f in zip(df.columns, target.fields)]
    )
    cast.write.insertInto(name, overwrite=True)
    return spark.table(name).count()


def register_partitioned(
    spark: SparkSession,
    name: str,
    path: str,
    ddl: str,
    partition_by: Sequence[str],
    fmt: str = "parquet",
) -> None:
    """Expose folders ``<path>/<col>=<value>/`` as an external partitioned
    table and add the partitions found in the folders."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({ddl}) USING {fmt} "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def add_partitions(spark: SparkSession, name: str, column: str, values: Iterable[str | None]) -> None:
    """Make new folders ``<column>=<value>`` of an external table visible; None is the
    folder of rows without a value."""
    specs = " ".join(f"PARTITION ({column}={'NULL' if value is None else repr(value)})" for value in values)
    if specs:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def define_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Name a query so later SQL can build on it."""
    df = spark.sql(sql)
    df.createOrReplaceTempView(name)
    return df


def drop_tables(
    spark: SparkSession,
    tables: Iterable[str] = (),
    views: Iterable[str] = (),
    databases: Iterable[str] = (),
) -> list[tuple[str, str, bool]]:
    """Repeatable teardown: drop views, tables and databases if they exist.

    Dropping an external table leaves its files in place.  Returns
    ``(name, kind, existed)`` for each object.
    """
    catalog = spark.catalog
    done = []
    for v in views:
        existed = catalog.tableExists(v)
        spark.sql(f"DROP VIEW IF EXISTS {v}")
        done.append((v, "view", existed))
    for t in tables:
        existed = catalog.tableExists(t)
        spark.sql(f"DROP TABLE IF EXISTS {t}")
        done.append((t, "table", existed))
    for d in databases:
        existed = catalog.databaseExists(d)
        spark.sql(f"DROP DATABASE IF EXISTS {d} CASCADE")
        done.append((d, "database", existed))
    return done


def from_rows(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """A small literal table (seeds, parameters, scoring input)."""
    return spark.createDataFrame(rows, schema)


def uniform_column(seed: int, key: Column, name: str) -> Column:
    """A uniform double in [0, 1) derived from ``md5(seed:key:name)``.

    Independent of partitioning and row order, and reproducible in any SQL
    engine with ``md5``.
    """
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(name)))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / float(16**13)


def random_table(
    spark: SparkSession,
    n: int,
    columns: Sequence[str],
    low: float = 0.0,
    high: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """``n`` rows with an ``id`` and uniform columns in ``[low, high)``,
    generated in parallel by ``spark.range``."""
    ids = spark.range(n)
    return ids.select(
        "id",
        *[(F.lit(low) + (high - low) * uniform_column(seed, F.col("id"), c)).alias(c) for c in columns],
    )
