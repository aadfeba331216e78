"""A table in buckets by key, into which rows are merged without rewriting the rest.

Each bucket is a folder of its own.  A merge writes the buckets that change to new folders,
never over those that are being read, and then a new version: a list of the folders that make up
the table.  Readers see a whole version or the one before.  Two merges at once would write
the same version; the second fails and can be repeated.  Folders of old versions stay until
whoever runs the store deletes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.sources.folders import folder_names
from corvid.sources.store import upsert_by_key

_VERSION = "bucket int, folder string"


@dataclass
class MergeStore:
    """The store at ``path``, with one row per value of ``keys``: the greatest by ``order``, then
    by its remaining columns, of all rows ever merged.

    ``buckets`` is fixed when the store is created.  A bucket is written by one task, so
    choose enough of them to keep each at a few hundred megabytes.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    keys: Sequence[str]
    order: Sequence[str]
    buckets: int = 32

    def create(self) -> MergeStore:
        """Start an empty store; fails if there is one."""
        self._write_version(0, {})
        return self

    def version(self) -> int:
        """The number of merges that changed something."""
        return max(int(name.removeprefix("version=")) for name in folder_names(self.spark, f"{self.path}/versions", complete=True))

    def folders(self) -> dict[int, str]:
        """The folder of each bucket that holds rows."""
        rows = self.spark.read.schema(_VERSION).parquet(f"{self.path}/versions/version={self.version()}").collect()
        return {row.bucket: row.folder for row in rows}

    def read(self) -> DataFrame:
        return self._rows(self.folders().values())

    def merge(self, rows: DataFrame) -> int:
        """Merge ``rows`` and return the version that holds them.  Merging rows again, in any
        order or split, changes nothing, not even the version."""
        folders, number = self.folders(), self.version()
        batch = f"{self.path}/data/{uuid.uuid4().hex}"
        arriving = upsert_by_key(self._rows([]), rows.select(*self.schema.names), self.keys, self._ordering())
        if folders:
            arriving = self._news(arriving, folders, batch)
            changed = [row.bucket for row in arriving.select("bucket").distinct().collect()]
            if not changed:
                return number
            old = self._rows([folders[bucket] for bucket in changed if bucket in folders])
            arriving = upsert_by_key(old, arriving.drop("bucket"), self.keys, self._ordering())
        merged = arriving.select(*self.schema.names, self._bucket())
        # An explicit count, as adaptive execution would have one task write all small buckets.
        writers = min(self.buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        merged.repartition(writers, "bucket").write.partitionBy("bucket").parquet(f"{batch}/merged")
        names = folder_names(self.spark, f"{batch}/merged")
        found = {int(name.removeprefix("bucket=")) for name in names if name.startswith("bucket=")}
        self._write_version(number + 1, folders | {bucket: f"{batch}/merged/bucket={bucket}" for bucket in found})
        return number + 1

    def _news(self, arriving: DataFrame, folders: dict[int, str], batch: str) -> DataFrame:
        """The arriving rows that the store lacks, or has an older version of, with their
        buckets.  Only the buckets they belong to are read."""
        arriving.withColumn("bucket", self._bucket()).write.parquet(f"{batch}/arriving")
        arrived = self.spark.read.schema(T.StructType([*self.schema, T.StructField("bucket", T.IntegerType())])).parquet(f"{batch}/arriving")
        touched = [row.bucket for row in arrived.select("bucket").distinct().collect()]
        old = self._rows([folders[bucket] for bucket in touched if bucket in folders])
        same_key = F.lit(True)
        for key in self.keys:
            same_key &= F.col(f"new.{key}").eqNullSafe(F.col(f"old.{key}"))
        newer = F.col("old.held").isNull() | (self._as_struct("new") > self._as_struct("old"))
        joined = arrived.alias("new").join(old.withColumn("held", F.lit(True)).alias("old"), same_key, "left")
        joined.where(newer).select("new.*").write.parquet(f"{batch}/news")
        return self.spark.read.schema(arrived.schema).parquet(f"{batch}/news")

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        folders = list(folders)
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _ordering(self) -> list[Column]:
        return [F.col(name) for name in self.order]

    def _as_struct(self, side: str) -> Column:
        values = [*self.order, *[name for name in self.schema.names if name not in self.keys]]
        return F.struct(*[F.col(f"{side}.{name}").alias(f"_{n}") for n, name in enumerate(values)])

    def _write_version(self, number: int, folders: dict[int, str]) -> None:
        rows = self.spark.createDataFrame(sorted(folders.items()), _VERSION)
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{self.path}/versions/version={number}")
