"""Community mean scores maintained over a stream of comments.

The per-community (sum, count) state lives in the checkpoint, so a restart
neither loses nor recounts rows; each micro-batch emits the communities
whose mean changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from corvid.plans.comments import community_averages
from corvid.session import work_path
from corvid.sources.tables import stream_table
from corvid.streaming.sinks import latest_rows, start_updates

AVERAGE_SCHEMA = "subreddit string, avg_score double"


def start_community_averages(
    comments: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming aggregate; updates go to ``output/batch=<id>``."""
    return start_updates(community_averages(comments), output, checkpoint, available_now, keys=["subreddit"])


def current_averages(spark: SparkSession, output: str) -> DataFrame:
    """Per community, the mean from the latest update that touched it."""
    return latest_rows(spark, output, AVERAGE_SCHEMA, ["subreddit"])


def run_streaming_community_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream = stream_table(spark, tables_dir, "comments")
    base = work_path(spark, "streaming_community_averages")
    start_community_averages(stream, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return current_averages(spark, f"{base}/updates")
