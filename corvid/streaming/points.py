"""Running least-squares fit over a stream of "x y" point messages.

The state is one row of regression aggregates held in the checkpoint; each
micro-batch emits the updated ``n, slope, intercept``.  A restarted query
continues from the checkpointed totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from corvid.functions.fields import point_xy
from corvid.plans.points import points
from corvid.session import work_path
from corvid.sources.tables import stream_table
from corvid.streaming.sinks import latest_rows, start_updates

FIT_SCHEMA = "n bigint, slope double, intercept double"
INTAKE_SCHEMA = "offset bigint, partition int, ts timestamp_ntz, x double, y double, value binary, valid boolean"


def running_linear_fit(messages: DataFrame) -> DataFrame:
    """Streaming ``n, slope, intercept`` over every valid message so far."""
    p = points(messages)
    return p.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )


def start_running_fit(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the fit, writing each batch's update to ``output/batch=<id>``.

    ``messages`` is any streaming DataFrame with a binary or string
    ``value`` (a Kafka subscription or a file stream)."""
    return start_updates(running_linear_fit(messages), output, checkpoint, available_now)


def read_message_stream(spark: SparkSession, fmt: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Subscribe to a message source (e.g. ``kafka`` with ``subscribe``);
    the payload is the ``value`` column.  File sources need a ``schema``."""
    reader = spark.readStream.format(fmt).options(**options)
    return (reader.schema(schema) if schema else reader).load()


def start_message_intake(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep every message of the stream under ``table``, once: typed points in
    ``valid=true``, all others with their unaltered value in ``valid=false``.

    The file sink commits each micro-batch through its log, so a stop and restart
    from the same checkpoint neither loses nor repeats a message.
    """
    x, y = point_xy(F.col("value"))
    valid = x.isNotNull()
    rows = messages.select("offset", "partition", "ts", x.alias("x"), y.alias("y"), F.when(~valid, F.col("value")).alias("value"), valid.alias("valid"))
    writer = rows.writeStream.format("parquet").partitionBy("valid").option("path", table).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def taken_messages(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The points and the malformed messages that :func:`start_message_intake` stored."""
    stored = spark.read.schema(INTAKE_SCHEMA).parquet(table)
    return stored.where("valid").drop("value", "valid"), stored.where("not valid").drop("x", "y", "valid")


def current_fit(spark: SparkSession, output: str) -> DataFrame:
    """The latest emitted fit."""
    return latest_rows(spark, output, FIT_SCHEMA, [])


def run_running_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``point_messages`` through the running fit and return the
    final update."""
    stream = stream_table(spark, tables_dir, "point_messages")
    base = work_path(spark, "running_linear_fit")
    query = start_running_fit(stream, f"{base}/updates", f"{base}/checkpoint")
    query.awaitTermination()
    return current_fit(spark, f"{base}/updates")


def run_point_message_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in ``point_messages`` as a stream and return the table of points."""
    base = work_path(spark, "message_intake")
    start_message_intake(stream_table(spark, tables_dir, "point_messages"), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return taken_messages(spark, f"{base}/table")[0]
