"""Daily weather observations: cleaning, max/min pairing, widest daily
range and days until a precipitation total is reached.

Values are tenths of a degree (or of a millimetre).  Only readings with a
NULL ``qflag`` (passed quality checks) are used by the range jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.grouping import expand_copies, pair_measures, steps_to_threshold, top_rows_per_group
from corvid.plans.common import output_path, read_back
from corvid.sources.files import write_csv, write_json
from corvid.sources.tables import read_table

WEATHER_ETL_SQL = """
SELECT station, date, CAST(value AS DOUBLE) / 10 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""

STATION_DAY_PAIRS_SQL = """
WITH ok AS (SELECT * FROM weather_obs WHERE qflag IS NULL)
SELECT a.station, a.date, CAST(a.value AS DOUBLE) / 10 AS tmax, CAST(b.value AS DOUBLE) / 10 AS tmin
FROM ok a JOIN ok b ON a.station = b.station AND a.date = b.date
WHERE a.observation = 'TMAX' AND b.observation = 'TMIN'
"""

WIDEST_DAILY_RANGE_SQL = """
WITH ok AS (SELECT * FROM weather_obs WHERE qflag IS NULL),
pairs AS (
  SELECT a.station, a.date, abs(a.value - b.value) AS tenths
  FROM ok a JOIN ok b ON a.station = b.station AND a.date = b.date
  WHERE a.observation = 'TMAX' AND b.observation = 'TMIN'
),
best AS (SELECT date, max(tenths) AS tenths FROM pairs GROUP BY date)
SELECT p.date, p.station, CAST(p.tenths AS DOUBLE) / 10 AS range
FROM pairs p JOIN best b ON p.date = b.date AND p.tenths = b.tenths
ORDER BY p.date, p.station
"""

DAYS_TO_RAIN_TOTAL_SQL = """
WITH d AS (
  SELECT station, date, max(value) AS v FROM weather_obs
  WHERE observation = 'PRCP' AND qflag IS NULL GROUP BY station, date
),
r AS (
  SELECT station, date, row_number() OVER (PARTITION BY station ORDER BY date) AS pos,
         sum(v) OVER (PARTITION BY station ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM d
)
SELECT station, CAST(min(pos) FILTER (WHERE cum >= 1000) AS BIGINT) AS steps,
       arg_min(date, pos) FILTER (WHERE cum >= 1000) AS reached_date
FROM r GROUP BY station
"""


STATION_MONTHLY_EXTREMES_SQL = """
WITH ok AS (
  SELECT station, substr(date, 1, 6) AS month, date, observation, value FROM weather_obs
  WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
),
hi AS (SELECT station, month, max(value) AS v FROM ok WHERE observation = 'TMAX' GROUP BY station, month),
hid AS (SELECT o.station, o.month, h.v, min(o.date) AS d FROM ok o JOIN hi h
        ON o.station = h.station AND o.month = h.month AND o.value = h.v AND o.observation = 'TMAX'
        GROUP BY o.station, o.month, h.v),
lo AS (SELECT station, month, min(value) AS v FROM ok WHERE observation = 'TMIN' GROUP BY station, month),
lod AS (SELECT o.station, o.month, l.v, min(o.date) AS d FROM ok o JOIN lo l
        ON o.station = l.station AND o.month = l.month AND o.value = l.v AND o.observation = 'TMIN'
        GROUP BY o.station, o.month, l.v),
keys AS (SELECT DISTINCT station, month FROM ok)
SELECT k.station, k.month, CAST(hid.v AS DOUBLE) / 10 AS tmax, hid.d AS tmax_date,
       CAST(lod.v AS DOUBLE) / 10 AS tmin, lod.d AS tmin_date
FROM keys k
LEFT JOIN hid ON k.station = hid.station AND k.month = hid.month
LEFT JOIN lod ON k.station = lod.station AND k.month = lod.month
"""


def _tenths_to_degrees(c: str) -> F.Column:
    return F.col(c).cast("double") / 10.0


def weather_etl(obs: DataFrame, prefix: str = "CA", kind: str = "TMAX") -> DataFrame:
    """``station, date, tmax``: quality-checked readings of one kind at
    stations whose id starts with ``prefix``; degrees = value / 10."""
    kept = obs.where(F.col("qflag").isNull() & F.col("station").startswith(prefix) & (F.col("observation") == kind))
    return kept.select("station", "date", _tenths_to_degrees("value").alias("tmax"))


def _checked(obs: DataFrame) -> DataFrame:
    return obs.where(F.col("qflag").isNull()).select("station", "date", "observation", "value")


def distinct_pairs(obs: DataFrame) -> DataFrame:
    """``station, date, hi, lo, copies``: each distinct (TMAX value, TMIN
    value) of a station-day, with ``copies`` = how many reading pairs it
    stands for (TMAX copies x TMIN copies)."""
    return pair_measures(_checked(obs), ["station", "date"], "observation", "value", "TMAX", "TMIN", "hi", "lo", "copies")


def station_day_pairs(obs: DataFrame) -> DataFrame:
    """``station, date, tmax, tmin``: every TMAX reading paired with every
    TMIN reading of the same station and date (repeated readings multiply)."""
    pairs = expand_copies(distinct_pairs(obs), "copies")
    return pairs.select("station", "date", _tenths_to_degrees("hi").alias("tmax"), _tenths_to_degrees("lo").alias("tmin"))


def widest_daily_range(obs: DataFrame) -> DataFrame:
    """``date, station, range``: per date, every pair whose range equals the
    date's maximum, ordered by date and station; a repeated winning pair
    appears as often as it is formed.

    Ranges are ranked as integer tenths and divided last, so ties are exact.
    The per-date maximum is a partial aggregate joined back on
    ``(date, tenths)``; no date is ever gathered into a single task, and
    copies are expanded only for the winners.
    """
    pairs = distinct_pairs(obs).select("date", "station", F.abs(F.col("hi") - F.col("lo")).alias("tenths"), "copies")
    top = expand_copies(top_rows_per_group(pairs, "date", "tenths"), "copies")
    return top.select("date", "station", (F.col("tenths").cast("double") / 10.0).alias("range")).orderBy("date", "station")


def station_monthly_extremes(obs: DataFrame) -> DataFrame:
    """``station, month, tmax, tmax_date, tmin, tmin_date``: per station and
    month (``yyyyMM`` of the date text), the highest quality-checked TMAX and
    the lowest TMIN in degrees, each with the earliest date it occurred;
    NULLs for a kind with no reading that month.

    One grouped aggregate: ``min(struct(-value, date))`` picks the highest
    value and, on a tie, the earliest date, combined map-side like a plain
    minimum.
    """
    rows = _checked(obs).where(F.col("observation").isin("TMAX", "TMIN"))
    is_hi = F.col("observation") == "TMAX"
    hi = F.min(F.when(is_hi, F.struct((-F.col("value")).alias("v"), F.col("date").alias("d")))).alias("_hi")
    lo = F.min(F.when(~is_hi, F.struct(F.col("value").alias("v"), F.col("date").alias("d")))).alias("_lo")
    out = rows.groupBy("station", F.substring("date", 1, 6).alias("month")).agg(hi, lo)
    return out.select(
        "station",
        "month",
        (-F.col("_hi.v")).cast("double") / 10.0,
        F.col("_hi.d"),
        F.col("_lo.v").cast("double") / 10.0,
        F.col("_lo.d"),
    ).toDF("station", "month", "tmax", "tmax_date", "tmin", "tmin_date")


def heat_waves(obs: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """``station, started, ended, days, peak``: every run of ``min_days`` or more calendar days
    on which a station's quality-checked maximum reached ``threshold`` degrees, as long as
    possible.  A day without a reading ends a run, and so does a date that does not exist."""
    day = F.when(F.col("date").rlike(r"^[0-9]{8}\z"), F.try_to_timestamp("date", F.lit("yyyyMMdd")).cast("date"))
    rows = obs.where(F.col("qflag").isNull() & (F.col("observation") == "TMAX") & F.col("station").isNotNull())
    hottest = rows.groupBy("station", day.alias("day")).agg((F.max("value").cast("double") / 10.0).alias("peak"))
    hot = hottest.where(F.col("day").isNotNull() & (F.col("peak") >= threshold))
    # Days in a row have the same distance to their number.
    number = F.row_number().over(Window.partitionBy("station").orderBy("day"))
    runs = hot.withColumn("run", F.date_sub("day", number)).groupBy("station", "run")
    waves = runs.agg(F.min("day").alias("started"), F.max("day").alias("ended"), F.count("*").cast("int").alias("days"), F.max("peak").alias("peak"))
    return waves.where(F.col("days") >= min_days).drop("run")


def days_to_rain_total(obs: DataFrame, threshold: int = 1000) -> DataFrame:
    """``station, steps, reached_date``: per station, the 1-based position of
    the first precipitation day (one reading per day, the greatest) at which
    the running total reaches ``threshold``; NULLs if never."""
    daily = (
        obs.where((F.col("observation") == "PRCP") & F.col("qflag").isNull())
        .groupBy("station", "date")
        .agg(F.max("value").alias("value"))
    )
    return steps_to_threshold(daily, "station", "date", "value", threshold, "steps", "reached_date")


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_obs", ["station", "date", "observation", "value", "qflag"])


def run_weather_etl(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean TMAX readings of Canadian stations, written as gzip JSON lines."""
    path = output_path(spark, "weather_etl", output)
    write_json(weather_etl(_obs(spark, tables_dir)), path, compression="gzip", mode="overwrite")
    return read_back(spark, "json", path, "station string, date string, tmax double")


def run_station_day_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_day_pairs(_obs(spark, tables_dir))


def run_widest_daily_range(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Widest ranges per date, written as headerless CSV."""
    path = output_path(spark, "widest_daily_range", output)
    write_csv(widest_daily_range(_obs(spark, tables_dir)), path, mode="overwrite")
    back = read_back(spark, "csv", path, "date string, station string, range double")
    return back.orderBy("date", "station")


def run_station_monthly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_extremes(_obs(spark, tables_dir))


def run_days_to_rain_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_to_rain_total(_obs(spark, tables_dir))
