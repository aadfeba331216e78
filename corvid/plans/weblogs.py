"""Web-server access logs: loading into a keyed log table, traffic per
host and day, whole-log summaries and the request/bytes correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.functions.logs import parse_access_log, parse_status, with_row_id
from corvid.operators.grouping import top_rows_per_group
from corvid.operators.slices import before_slice, join_slices, stored_slices
from corvid.operators.stats import pearson
from corvid.session import work_path
from corvid.sources.store import append_store, read_store
from corvid.sources.tables import read_table

# DuckDB (RE2) form of the log pattern, with ASCII white space spelled out
# (RE2's \s leaves out the vertical tab).
_NS = r"[^ \t\n\r\f\v]"
_LOG_RE2 = rf'({_NS}+) - - \[({_NS}+) [+-][0-9]+\] "[A-Z]+ ({_NS}+) HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)'
_PARSED_SQL = f"""
parsed AS (
  SELECT regexp_extract(line, '^{_LOG_RE2}$', 1) AS host,
         regexp_extract(line, '^{_LOG_RE2}$', 2) AS t,
         regexp_extract(line, '^{_LOG_RE2}$', 3) AS path,
         CAST(regexp_extract(line, '^{_LOG_RE2}$', 4) AS BIGINT) AS bytes
  FROM access_log
  WHERE regexp_full_match(line, '{_LOG_RE2}')
),
timed AS (
  SELECT host, path, bytes,
         CASE WHEN regexp_full_match(t, '[0-9]{{2}}/[A-Za-z]{{3}}/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN try_strptime(t, '%d/%b/%Y:%H:%M:%S') END AS ts
  FROM parsed
)"""

HOST_TRAFFIC_SQL = f"""
WITH {_PARSED_SQL}
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes FROM parsed GROUP BY host
"""

TOTAL_BYTES_SQL = f"""
WITH {_PARSED_SQL}
SELECT CAST(sum(bytes) AS BIGINT) AS bytes FROM parsed
"""

HOST_TRAFFIC_CORRELATION_SQL = f"""
WITH {_PARSED_SQL},
h AS (SELECT host, CAST(count(*) AS DOUBLE) AS x, CAST(sum(bytes) AS DOUBLE) AS y FROM parsed GROUP BY host),
s AS (SELECT count(*) AS n, covar_pop(x, y) AS c, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM h)
SELECT n, CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN (c / (sx * sy)) * (c / (sx * sy)) END AS r2
FROM s
"""

LOAD_ACCESS_LOGS_SQL = f"""
WITH {_PARSED_SQL}
SELECT host, coalesce(ts, TIMESTAMP '1970-01-01 00:00:00') AS datetime, path, bytes FROM timed
"""

LOG_SUMMARY_SQL = f"""
WITH {_PARSED_SQL}
SELECT count(*) AS lines, count(DISTINCT host) AS hosts, CAST(sum(bytes) AS BIGINT) AS bytes_total,
       avg(bytes) AS bytes_mean, min(bytes) AS bytes_min, max(bytes) AS bytes_max,
       min(ts) AS first_time, max(ts) AS last_time
FROM timed
"""

HOST_DAILY_TRAFFIC_SQL = f"""
WITH {_PARSED_SQL}
SELECT host, CAST(ts AS DATE) AS day, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM timed WHERE ts IS NOT NULL GROUP BY host, CAST(ts AS DATE)
"""

HOST_HOURLY_PEAKS_SQL = f"""
WITH {_PARSED_SQL},
h AS (SELECT host, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS requests FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2),
m AS (SELECT host, max(requests) AS requests FROM h GROUP BY host)
SELECT h.host, h.hour, h.requests FROM h JOIN m ON h.host = m.host AND h.requests = m.requests
"""

HOST_STATUS_BREAKDOWN_SQL = f"""
WITH {_PARSED_SQL},
s AS (
  SELECT regexp_extract(line, '^{_LOG_RE2}$', 1) AS host,
         regexp_extract(line, '" ([0-9]+) [0-9]+$', 1) AS status,
         CAST(regexp_extract(line, '^{_LOG_RE2}$', 4) AS BIGINT) AS bytes
  FROM access_log WHERE regexp_full_match(line, '{_LOG_RE2}')
)
SELECT host, substr(status, 1, 1) || 'xx' AS status_class, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM s GROUP BY 1, 2
"""

HOST_VISITS_SQL = f"""
WITH {_PARSED_SQL},
marked AS (
  SELECT host, ts, bytes, CASE WHEN ts - lag(ts) OVER (PARTITION BY host ORDER BY ts) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM timed WHERE ts IS NOT NULL
),
numbered AS (SELECT *, 1 + sum(opens) OVER (PARTITION BY host ORDER BY ts) AS visit FROM marked)
SELECT host, CAST(visit AS BIGINT) AS visit, min(ts) AS started, max(ts) AS ended, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM numbered GROUP BY host, visit
"""

# Columns of the keyed log table, keyed by (host, id).
LOG_TABLE_DDL = "host STRING, datetime TIMESTAMP_NTZ, path STRING, bytes BIGINT, id STRING"


def parsed_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Parsed log rows ``host, datetime, path, bytes, time_valid``."""
    return parse_access_log(logs, line)


def host_traffic(logs: DataFrame) -> DataFrame:
    """``host, requests, bytes`` per host (exact names), a partial aggregate
    so a handful of very busy hosts do not unbalance the shuffle."""
    return parsed_lines(logs).groupBy("host").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )


def host_traffic_correlation(logs: DataFrame) -> DataFrame:
    """``n, r, r2``: correlation across hosts of requests and bytes."""
    return pearson(host_traffic(logs), "requests", "bytes")


def traffic_correlation_of_table(table: DataFrame) -> DataFrame:
    """The same correlation computed from a stored log table."""
    per_host = table.groupBy("host").agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    return pearson(per_host, "requests", "bytes")


def total_bytes(logs: DataFrame) -> DataFrame:
    """``bytes``: the sum over every parsed line (NULL if none parse)."""
    return parsed_lines(logs).agg(F.sum("bytes").cast("long").alias("bytes"))


def log_summary(logs: DataFrame) -> DataFrame:
    """Whole-log totals; the time span ignores rows with the fallback time."""
    p = parsed_lines(logs)
    real = F.when(F.col("time_valid"), F.col("datetime"))
    return p.agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("host").alias("hosts"),
        F.sum("bytes").cast("long").alias("bytes_total"),
        F.avg("bytes").cast("double").alias("bytes_mean"),
        F.min("bytes").alias("bytes_min"),
        F.max("bytes").alias("bytes_max"),
        F.min(real).alias("first_time"),
        F.max(real).alias("last_time"),
    )


def host_daily_traffic(logs: DataFrame) -> DataFrame:
    """``host, day, requests, bytes`` per host and calendar day of the log's
    own clock; rows with the fallback time are left out."""
    p = parsed_lines(logs).where(F.col("time_valid"))
    return p.groupBy("host", F.to_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )


def host_visits(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``host, visit, started, ended, requests, bytes``: a host's requests in
    time order, cut where more than ``gap_minutes`` pass without one.  Lines
    with the fallback time are left out.

    Requests are summed up per host and second, so a very busy host brings one row per
    second at most, and its seconds are spread over tasks in slices of time.
    """
    seconds = (
        parsed_lines(logs)
        .where(F.col("time_valid"))
        .groupBy("host", "datetime")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    )
    seconds = stored_slices(seconds, ["host"], ["datetime"])
    gap = 60 * gap_minutes
    # Visits that begin within a slice are numbered there; whether one begins at its border
    # depends on the last request of the slice before.
    in_time = Window.partitionBy("host", "slice").orderBy("datetime")
    silence = F.timestamp_diff("SECOND", F.lag("datetime").over(in_time), F.col("datetime"))
    opens = seconds.withColumn("opens", F.when(silence > gap, 1).otherwise(0))
    slices = opens.groupBy("host", "slice").agg(F.sum("opens").alias("inside"), F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    before = F.timestamp_diff("SECOND", F.lag("last").over(Window.partitionBy("host").orderBy("slice")), F.col("first"))
    slices = slices.withColumn("border", F.when(before > gap, 1).otherwise(0)).withColumn("both", F.col("inside") + F.col("border"))
    slices = slices.select("host", "slice", (before_slice("both", ["host"]) + F.col("border")).alias("ahead"))
    return (
        join_slices(opens, slices, ["host"])
        .withColumn("visit", F.col("ahead") + F.sum("opens").over(in_time) + 1)
        .groupBy("host", "visit")
        .agg(
            F.min("datetime").alias("started"),
            F.max("datetime").alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").cast("long").alias("bytes"),
        )
    )


def host_hourly_peaks(logs: DataFrame) -> DataFrame:
    """``host, hour, requests``: for each host, the hour of day (0-23, the
    log's own clock) with the most parsed requests; tied hours all appear.
    Lines with the fallback time are left out."""
    p = parsed_lines(logs).where(F.col("time_valid"))
    per_hour = p.groupBy("host", F.hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("requests"))
    return top_rows_per_group(per_hour, "host", "requests").select("host", "hour", "requests")


def host_status_breakdown(logs: DataFrame) -> DataFrame:
    """``host, status_class, requests, bytes``: parsed lines per host and
    HTTP status class (``2xx``, ``3xx``, ``4xx``, ``5xx``, from the first
    digit), to separate errors from served traffic."""
    p = parse_status(logs)
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    return p.groupBy("host", status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes")
    )


def log_rows(logs: DataFrame) -> DataFrame:
    """Rows for the keyed log table: ``host, datetime, path, bytes, id``."""
    return with_row_id(parsed_lines(logs).drop("time_valid"))


def load_access_logs(logs: DataFrame, fmt: str, partitions: int | None = None, **options) -> None:
    """Parse and append to a keyed log table.

    Raw log files are often a few large gzip files, each read by one task.
    ``partitions`` spreads the lines over that many writers first; without it
    Spark sizes the writers by the data.  Rows are
    ordered by the table key within each writer.
    """
    logs = logs if partitions else logs.hint("rebalance")
    append_store(log_rows(logs), fmt, partitions=partitions, sort_by=("host", "id"), **options)


def run_load_access_logs(
    spark: SparkSession, tables_dir: str, target: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Append every parsed line of ``access_log`` to the Parquet log table at
    ``target`` (a new folder when not given) and return the table."""
    logs = read_table(spark, tables_dir, "access_log", ["line"])
    path = target or work_path(spark, "log_table")
    load_access_logs(logs, "parquet", partitions=partitions, path=path)
    return read_store(spark, "parquet", path=path).select("host", "datetime", "path", "bytes", "id")


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log", ["line"])


def run_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_traffic(_logs(spark, tables_dir))


def run_host_traffic_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_traffic_correlation(_logs(spark, tables_dir))


def run_total_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_bytes(_logs(spark, tables_dir))


def run_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_summary(_logs(spark, tables_dir))


def run_host_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_visits(_logs(spark, tables_dir))


def run_host_hourly_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_hourly_peaks(_logs(spark, tables_dir))


def run_host_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_status_breakdown(_logs(spark, tables_dir))


def run_host_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return host_daily_traffic(_logs(spark, tables_dir))
