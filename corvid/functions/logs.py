"""Web-server access log parsing as column expressions.

A line is parsed when it matches, in full::

    host - - [dd/MMM/yyyy:HH:mm:ss +zone] "METHOD path HTTP/d.d" status bytes

with an upper-case method and numeric bytes.  Other lines (bytes ``-`` or beyond
the range of a long, lower-case method, no protocol, junk, empty) are dropped.  The zone offset
is ignored; a time text that is not a real date-time falls back to
1970-01-01 00:00:00 and is flagged.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_S = r"[^ \t\n\r\f\u000B]"  # any character but ASCII white space
# Whole-line log pattern; groups: host, time text, path, bytes.  \z anchors at
# the very end (Java's $ would also accept a trailing line terminator).
LOG_PATTERN = (
    rf"^({_S}+) - - \[({_S}+) [+-][0-9]+\] \"[A-Z]+ ({_S}+) HTTP/[0-9]\.[0-9]\" [0-9]+ ([0-9]+)\z"
)

# Time text layout dd/MMM/yyyy:HH:mm:ss; groups: day, month name, year, hour, minute, second.
LOG_TIME_PATTERN = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

FALLBACK_TIME = _dt.datetime(1970, 1, 1)


def log_time(text: Column) -> Column:
    """``dd/MMM/yyyy:HH:mm:ss`` (month in any case) as ``timestamp_ntz``;
    NULL when the text is not a real date-time (31/Jun, a misspelt month).

    Pure expressions: no session time zone is involved, so 02:30 on a
    daylight-saving day stays 02:30.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, LOG_TIME_PATTERN, i)

    month_name = F.lower(part(2))
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name).cast("int")
    return F.when(
        (part(1) != "") & (month > 0) & (part(3) > "0000") & (part(6) < "60"),
        F.try_make_timestamp_ntz(
            part(3).cast("int"),
            month,
            part(1).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            part(6).cast("int"),
        ),
    )


def parse_access_log(df: DataFrame, line: str = "line", fallback=FALLBACK_TIME) -> DataFrame:
    """``host, datetime, path, bytes, time_valid`` for each parsed line.

    ``time_valid`` is false where the time text was not a real date-time and
    ``datetime`` holds the fallback.  Repeated lines stay separate rows.
    """
    # One regex test per line.  A matching line is exactly ten fields joined
    # by single spaces (host, -, -, [time, zone], "METHOD, path, HTTP/d.d",
    # status, bytes), because no captured field holds white space.
    fields = F.split(F.col(line), " ")
    parsed = df.where(F.col(line).rlike(LOG_PATTERN)).select(
        fields.getItem(0).alias("host"),
        F.substring(fields.getItem(3), 2, 1 << 30).alias("_time"),
        fields.getItem(6).alias("path"),
        fields.getItem(9).alias("_bytes"),
    )
    ts = log_time(F.col("_time"))
    return parsed.where(F.col("_bytes").try_cast("long").isNotNull()).select(
        "host",
        F.coalesce(ts, F.lit(fallback).cast("timestamp_ntz")).alias("datetime"),
        "path",
        F.col("_bytes").try_cast("long").alias("bytes"),
        ts.isNotNull().alias("time_valid"),
    )


def parse_status(df: DataFrame, line: str = "line") -> DataFrame:
    """``host, status, bytes`` of each parsed line (``status`` as text, the
    field before the bytes)."""
    fields = F.split(F.col(line), " ")
    return df.where(F.col(line).rlike(LOG_PATTERN)).select(
        fields.getItem(0).alias("host"),
        fields.getItem(8).alias("status"),
        fields.getItem(9).try_cast("long").alias("bytes"),
    ).where(F.col("bytes").isNotNull())


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique string id, so equal lines remain separate rows.

    ``uuid()`` is seeded per query and partition, so a retried task
    regenerates the same ids for the same rows.
    """
    return df.withColumn(name, F.expr("uuid()"))
