"""Continuous loading of arriving log lines into the keyed log table.

The Parquet file sink commits each micro-batch through its metadata log, so
after a stop and restart from the same checkpoint every parsed line is in
the table exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corvid.plans.weblogs import log_rows
from corvid.session import work_path
from corvid.sources.tables import stream_table


def start_log_load(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet"
) -> StreamingQuery:
    """Parse streaming log lines (column ``line``) and append each
    micro-batch to the log table at ``table``."""
    writer = (
        log_rows(lines)
        .writeStream.format(fmt)
        .outputMode("append")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_streaming_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = stream_table(spark, tables_dir, "access_log")
    base = work_path(spark, "streaming_log_load")
    start_log_load(stream, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table").select("host", "datetime", "path", "bytes", "id")
