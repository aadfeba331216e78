"""Hourly page-view leaders from page-count files.

The hour is ``yyyyMMdd-HH`` from the file name ``pagecounts-yyyyMMdd-HHmmss``.
Candidate pages are English (``en`` exactly), not the main page
(``Main_Page`` exactly) and not special (title starting ``Special:``).
Repeated rows are separate counts; titles are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.grouping import argmax_by, group_max, top_rows_per_group, top_values_list
from corvid.plans.common import output_path, read_back
from corvid.sources.files import PAGECOUNT_FILE_STAMP, hour_from_file_name, write_json
from corvid.sources.tables import read_table

_HOUR_SQL = (
    "regexp_extract(file_name, 'pagecounts-([0-9]{8})-([0-9]{2})[0-9]{4}', 1) || '-' || "
    "regexp_extract(file_name, 'pagecounts-([0-9]{8})-([0-9]{2})[0-9]{4}', 2)"
)
_STAMPED = "regexp_matches(file_name, 'pagecounts-[0-9]{8}-[0-9]{6}')"
_CANDIDATES_SQL = f"""
candidates AS (
  SELECT {_HOUR_SQL} AS hour, language, title, views FROM pagecounts
  WHERE {_STAMPED} AND views IS NOT NULL AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
)"""

PAGECOUNT_HOURS_SQL = f"""
SELECT {_HOUR_SQL} AS hour, language, title, views, bytes FROM pagecounts
WHERE {_STAMPED} AND views IS NOT NULL AND bytes IS NOT NULL
"""

HOURLY_MAX_VIEWS_SQL = f"""
WITH {_CANDIDATES_SQL}
SELECT hour, max(views) AS views FROM candidates WHERE language = 'en' GROUP BY hour
"""

HOURLY_TOP_PAGE_SQL = f"""
WITH {_CANDIDATES_SQL}, en AS (SELECT * FROM candidates WHERE language = 'en'),
best AS (SELECT hour, max(views) AS views FROM en GROUP BY hour)
SELECT e.hour, e.views, max(e.title) AS title FROM en e JOIN best b ON e.hour = b.hour AND e.views = b.views
GROUP BY e.hour, e.views
"""

HOURLY_TOP_PAGES_SQL = f"""
WITH {_CANDIDATES_SQL}, en AS (SELECT * FROM candidates WHERE language = 'en'),
best AS (SELECT hour, max(views) AS views FROM en GROUP BY hour)
SELECT e.hour, e.title, e.views FROM en e JOIN best b ON e.hour = b.hour AND e.views = b.views
ORDER BY e.hour, e.title
"""

HOURLY_TOP_PAGES_LIST_SQL = f"""
WITH {_CANDIDATES_SQL}, en AS (SELECT * FROM candidates WHERE language = 'en'),
best AS (SELECT hour, max(views) AS views FROM en GROUP BY hour)
SELECT e.hour, e.views, list_sort(list(DISTINCT e.title)) AS titles
FROM en e JOIN best b ON e.hour = b.hour AND e.views = b.views
GROUP BY e.hour, e.views
"""

HOURLY_LANGUAGE_LEADERS_SQL = f"""
WITH {_CANDIDATES_SQL},
best AS (SELECT hour, language, max(views) AS views FROM candidates GROUP BY hour, language)
SELECT DISTINCT c.hour, c.language, c.title, c.views
FROM candidates c JOIN best b ON c.hour = b.hour AND c.language = b.language AND c.views = b.views
"""


PAGECOUNT_LANGUAGE_TOTALS_SQL = f"""
SELECT {_HOUR_SQL} AS hour, language, count(*) AS pages, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(bytes) AS BIGINT) AS bytes
FROM pagecounts WHERE {_STAMPED} AND views IS NOT NULL
GROUP BY 1, 2
"""


MOST_VIEWED_PAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, title) AS INTEGER) AS position, title, total_views
FROM (
  SELECT title, CAST(sum(views) AS BIGINT) AS total_views FROM pagecounts
  WHERE language = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:') AND views IS NOT NULL
  GROUP BY title ORDER BY total_views DESC, title LIMIT 10
)
ORDER BY position
"""


def with_hour(pagecounts: DataFrame) -> DataFrame:
    """Add ``hour`` from ``file_name``; rows without a stamp are dropped."""
    return pagecounts.withColumn("hour", hour_from_file_name(F.col("file_name"))).where(F.col("hour").isNotNull())


def pagecount_hours(pagecounts: DataFrame) -> DataFrame:
    """``hour, language, title, views, bytes`` of every parsable row."""
    rows = with_hour(pagecounts).where(F.col("views").isNotNull() & F.col("bytes").isNotNull())
    return rows.select("hour", "language", "title", "views", "bytes")


def candidates(pagecounts: DataFrame, lang: str | None = "en") -> DataFrame:
    """``hour, language, title, views`` of rows that may lead an hour."""
    rows = with_hour(pagecounts).where(
        F.col("views").isNotNull() & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    )
    if lang is not None:
        rows = rows.where(F.col("language") == lang)
    return rows.select("hour", "language", "title", "views")


def hourly_max_views(pagecounts: DataFrame, lang: str = "en") -> DataFrame:
    """``hour, views``: the highest count in each hour."""
    return group_max(candidates(pagecounts, lang), "hour", "views")


def hourly_top_page(pagecounts: DataFrame, lang: str = "en") -> DataFrame:
    """``hour, views, title``: one winner per hour, the greatest title on a tie."""
    return argmax_by(candidates(pagecounts, lang), "hour", "views", "title")


def hourly_top_pages(pagecounts: DataFrame, lang: str = "en") -> DataFrame:
    """``hour, title, views``: every row tied for its hour's maximum, by hour then title."""
    top = top_rows_per_group(candidates(pagecounts, lang), "hour", "views")
    return top.select("hour", "title", "views").orderBy("hour", "title")


def hourly_top_pages_list(pagecounts: DataFrame, lang: str = "en") -> DataFrame:
    """``hour, views, titles``: the sorted distinct titles tied for the maximum."""
    return top_values_list(candidates(pagecounts, lang), "hour", "views", "title", "titles")


def hourly_language_leaders(pagecounts: DataFrame) -> DataFrame:
    """``hour, language, title, views``: distinct leaders per hour and language."""
    top = top_rows_per_group(candidates(pagecounts, None), ["hour", "language"], "views")
    return top.select("hour", "language", "title", "views").distinct()


def most_viewed_pages(pagecounts: DataFrame, lang: str = "en", n: int = 10) -> DataFrame:
    """``position, title, total_views``: the ``n`` pages with the most views over
    all hours; equal totals are ordered by title.

    Each task keeps its own first ``n`` titles, so only those are merged, and
    positions are numbered on the ``n`` rows left.
    """
    rows = pagecounts.where(
        (F.col("language") == lang) & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    ).where(F.col("views").isNotNull())
    order = [F.col("total_views").desc(), F.col("title")]
    top = rows.groupBy("title").agg(F.sum("views").alias("total_views")).orderBy(*order).limit(n)
    position = F.row_number().over(Window.orderBy(*order)).alias("position")
    return top.select(position, "title", "total_views").orderBy("position")


def trending_pages(pagecounts: DataFrame, days: DataFrame, lang: str = "en", n: int = 10) -> DataFrame:
    """``day, position, title, views, gain``: for each day, the ``n`` pages whose views rose
    most since the day before, ties by title.

    ``days`` names the days that have files.  A day whose day before has none gives no
    rows, as every page would seem to rise.
    """
    rows = pagecounts.where(
        (F.col("language") == lang) & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    ).where(F.col("views").isNotNull() & F.col("bytes").isNotNull())
    stamp = F.regexp_extract("file_name", PAGECOUNT_FILE_STAMP, 1)
    daily = rows.groupBy(F.try_to_timestamp(stamp, F.lit("yyyyMMdd")).cast("date").alias("day"), "title").agg(F.sum("views").alias("views"))
    # A day's views count for it and against the next; one sum per page and day joins both.
    now = F.struct("day", F.col("views").alias("views"), F.lit(0).cast("long").alias("before"))
    then = F.struct(F.date_add("day", 1).alias("day"), F.lit(0).cast("long").alias("views"), F.col("views").alias("before"))
    both = daily.where("day IS NOT NULL").select("title", F.inline(F.array(now, then)))
    change = both.groupBy("day", "title").agg(F.sum("views").alias("views"), (F.sum("views") - F.sum("before")).alias("gain"))
    comparable = days.intersect(days.select(F.date_add("day", 1)))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "title")).alias("position")
    top = change.where("gain > 0").join(comparable, "day", "semi").select("day", place, "title", "views", "gain")
    return top.where(F.col("position") <= n)


def pagecount_language_totals(pagecounts: DataFrame) -> DataFrame:
    """``hour, language, pages, views, bytes``: rows, views and bytes per hour
    and language (repeats counted), the denominators for traffic shares."""
    rows = with_hour(pagecounts).where(F.col("views").isNotNull())
    return rows.groupBy("hour", "language").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("views").alias("views"), F.sum("bytes").alias("bytes")
    )


def _pagecounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pagecounts")


def run_pagecount_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagecount_hours(_pagecounts(spark, tables_dir))


def run_most_viewed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_viewed_pages(_pagecounts(spark, tables_dir))


def run_hourly_max_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_max_views(_pagecounts(spark, tables_dir))


def run_hourly_top_page(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Single winner per hour, written as JSON lines."""
    path = output_path(spark, "hourly_top_page", output)
    write_json(hourly_top_page(_pagecounts(spark, tables_dir)), path)
    return read_back(spark, "json", path, "hour string, views bigint, title string")


def run_hourly_top_pages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """All tied winners, written as JSON lines sorted by hour and title."""
    path = output_path(spark, "hourly_top_pages", output)
    write_json(hourly_top_pages(_pagecounts(spark, tables_dir)), path, mode="overwrite")
    return read_back(spark, "json", path, "hour string, title string, views bigint").orderBy("hour", "title")


def run_hourly_top_pages_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_top_pages_list(_pagecounts(spark, tables_dir))


def run_pagecount_language_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagecount_language_totals(_pagecounts(spark, tables_dir))


def run_hourly_language_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_language_leaders(_pagecounts(spark, tables_dir))
