"""Idempotent micro-batch sinks for Structured Streaming.

``foreachBatch`` may run a batch again after a failure; writing each batch
to its own ``batch=<id>`` folder with overwrite makes a replay replace the
earlier attempt instead of adding to it.

Every few batches the current result is written as one ``compacted/batch=<id>``
folder, so a reader opens that and the few batches since, however long the
query runs.  A compaction that was cut short is not used, and the batch it belongs to is run again
after a restart.  Older folders are left to whoever runs the query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.sources.folders import folder_names

#: Batches between two compactions.
COMPACT_EVERY = 20


def _batches(spark: SparkSession, base: str) -> list[int]:
    names = folder_names(spark, base, complete=True)
    return sorted(int(name.removeprefix("batch=")) for name in names if name.startswith("batch="))


def current_folders(spark: SparkSession, base: str, before: int | None = None) -> list[tuple[int, str]]:
    """Batch numbers and folders that make up the result, up to but not including the batch
    ``before``: the last compaction and the batches after it."""

    def earlier(folder: str) -> list[int]:
        return [batch for batch in _batches(spark, folder) if before is None or batch < before]

    compacted = earlier(f"{base}/compacted")[-1:]
    folders = [(batch, f"{base}/compacted/batch={batch}") for batch in compacted]
    return folders + [(batch, f"{base}/batch={batch}") for batch in earlier(base) if not compacted or batch > compacted[0]]


def _latest(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest ``batch`` that has it; without keys the latest row."""
    cols = [c for c in batches.columns if c not in ("batch", *keys)]
    latest: Column = F.max(F.struct(F.col("batch"), *[F.col(c) for c in cols])).alias("_r")
    if keys:
        out = batches.groupBy(*keys).agg(latest)
    else:
        out = batches.agg(latest).where(F.col("_r").isNotNull())
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def _read(spark: SparkSession, folders: list[tuple[int, str]], schema: str, fmt: str) -> DataFrame:
    parts = [spark.read.format(fmt).schema(schema).load(folder).withColumn("batch", F.lit(batch).cast("long")) for batch, folder in folders]
    return reduce(DataFrame.unionAll, parts, spark.createDataFrame([], f"{schema}, batch long"))


def batch_folder_writer(
    base: str, fmt: str = "parquet", keys: Sequence[str] = (), compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing batch ``id`` to ``<base>/batch=<id>``, and the
    result so far, one row per value of ``keys``, after every ``compact_every`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{base}/batch={batch_id}"
        batch.write.mode("overwrite").format(fmt).save(folder)
        if batch_id % compact_every == compact_every - 1:
            schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in batch.schema)
            folders = [*current_folders(spark, base, before=batch_id), (batch_id, folder)]
            result = _latest(_read(spark, folders, schema, fmt), keys)
            result.write.mode("overwrite").format(fmt).save(f"{base}/compacted/batch={batch_id}")

    return write


def latest_rows(
    spark: SparkSession, base: str, schema: str, keys: Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """The current result of an update-mode query: per key, the row of the
    latest batch that emitted it.  With no keys, the single latest row."""
    return _latest(_read(spark, current_folders(spark, base), schema, fmt), keys)


def start_updates(
    result: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    every: str = "10 seconds",
    keys: Sequence[str] = (),
    compact_every: int = COMPACT_EVERY,
):
    """Start an update-mode query whose changed rows go to
    ``output/batch=<id>`` each micro-batch, with its state and progress in
    ``checkpoint``.  ``keys`` name the row that an update replaces.  ``available_now``
    processes what is there and stops; otherwise it runs on a ``processingTime``
    trigger of ``every``."""
    writer = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(output, keys=keys, compact_every=compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
