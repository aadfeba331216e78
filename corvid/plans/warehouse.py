"""Retail star schema: customers, payment methods, venues (with open JSON
tags) and purchases.  Spending summaries by payment type, locality, venue
kind and day, and the warehouse loading and teardown jobs.

Means are doubles of the exact decimal mean; medians are exact (see
:func:`corvid.operators.grouping.summarize_with_median`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.fields import json_string_field
from corvid.operators.grouping import flag_membership, summarize_with_median
from corvid.session import work_path
from corvid.sources.folders import folder_names
from corvid.sources.store import add_partitions, create_database, drop_tables, load_table, register_partitioned
from corvid.sources.tables import read_table

# Places that count as local: city and postal-code prefix (first three characters).
LOCAL_AREAS = [("Vancouver", "V5K"), ("Vancouver", "V6B"), ("Burnaby", "V5H"), ("Surrey", "V3S"), ("Richmond", "V6X")]
LOCAL_PREFIXES = [prefix for _, prefix in LOCAL_AREAS]
_PREFIX_SQL = "('V5K', 'V6B', 'V5H', 'V3S', 'V6X')"

# Declared column types of the stored warehouse tables.
#: Purchases that one task writes into date folders.
PURCHASES_PER_WRITER = 2_000_000
#: What Spark names the folder of rows without a date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

STAR_DDL = {
    "customers": "custid STRING, custname STRING, street STRING, city STRING, province STRING, postalcode STRING",
    "paymentmethods": "pmid STRING, custid STRING, number STRING, expdate STRING, mtype STRING",
    "amenities": "amenid STRING, lat FLOAT, lon FLOAT, ts TIMESTAMP_NTZ, amenity STRING, amname STRING, tags VARIANT",
    "purchases": "purchid STRING, custid STRING, pmid STRING, amenid STRING, pdate DATE, amount DECIMAL(7,2)",
    "local_prefixes": "city STRING, pcprefix STRING",
}

# The table that holds each key column, and the rules that its store does not enforce.
KEY_HOLDERS = {"custid": "customers", "pmid": "paymentmethods", "amenid": "amenities", "purchid": "purchases"}
KEY_RULES = [(table, column, "key") for column, table in KEY_HOLDERS.items()] + [
    ("paymentmethods", "custid", "reference"),
    ("purchases", "custid", "reference"),
    ("purchases", "pmid", "reference"),
    ("purchases", "amenid", "reference"),
    ("purchases", "pmid", "owner"),
]

WAREHOUSE_KEY_AUDIT_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS broken FROM {table} t WHERE "
    + {
        "key": f"{column} IS NULL OR {column} IN (SELECT {column} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
        "reference": f"{column} IS NOT NULL AND NOT EXISTS (FROM {KEY_HOLDERS[column]} k WHERE k.{column} = t.{column})",
        "owner": "EXISTS (FROM paymentmethods m WHERE m.pmid = t.pmid)"
        " AND NOT EXISTS (FROM paymentmethods m WHERE m.pmid = t.pmid AND m.custid = t.custid)",
    }[rule]
    for table, column, rule in KEY_RULES
)

LOCAL_CUSTOMERS_SQL = f"""
SELECT custid, CASE WHEN substr(postalcode, 1, 3) IN {_PREFIX_SQL} THEN 1 ELSE 0 END AS is_local FROM customers
"""

MEDIAN_BY_PAYMENT_TYPE_SQL = """
SELECT m.mtype, quantile_cont(CAST(p.amount AS DOUBLE), 0.5) AS median
FROM purchases p
JOIN paymentmethods m ON p.pmid = m.pmid AND p.custid = m.custid
WHERE p.custid IN (SELECT custid FROM customers WHERE province = 'ON')
GROUP BY m.mtype
"""

SPEND_BY_LOCALITY_SQL = f"""
WITH c AS (
  SELECT custid, province, CASE WHEN substr(postalcode, 1, 3) IN {_PREFIX_SQL} THEN 1 ELSE 0 END AS is_local
  FROM customers
)
SELECT (c.is_local = 0 AND c.province = 'BC') AS from_bc_non_local, (c.is_local = 1) AS from_local,
       count(*) AS n, avg(p.amount) AS avg, quantile_cont(CAST(p.amount AS DOUBLE), 0.5) AS median
FROM purchases p JOIN c ON p.custid = c.custid
GROUP BY 1, 2
ORDER BY median
"""

SPEND_AT_TAGGED_VENUES_SQL = f"""
WITH v AS (
  SELECT amenid FROM amenities
  WHERE amenity = 'restaurant' AND json_valid(tags)
    AND json_type(tags, '$.cuisine') = 'VARCHAR'
    AND contains(lower(json_extract_string(tags, '$.cuisine')), 'sushi')
),
c AS (SELECT custid, CASE WHEN substr(postalcode, 1, 3) IN {_PREFIX_SQL} THEN 1 ELSE 0 END AS is_local FROM customers)
SELECT avg(p.amount) AS avg, quantile_cont(CAST(p.amount AS DOUBLE), 0.5) AS median, c.is_local
FROM purchases p JOIN c ON p.custid = c.custid
WHERE p.amenid IN (SELECT amenid FROM v)
GROUP BY c.is_local
ORDER BY c.is_local
"""

DAILY_SPEND_SQL = """
SELECT pdate, avg(amount) AS avg, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median
FROM purchases WHERE month(pdate) = 8 AND day(pdate) <= 5
GROUP BY pdate ORDER BY pdate
"""

PURCHASE_DATE_SPAN_SQL = """
SELECT CAST(date_diff('day', min(pdate), max(pdate)) AS INTEGER) AS days FROM purchases
"""

CUSTOMERS_PER_PROVINCE_SQL = """
SELECT count(province) AS n, province FROM customers GROUP BY province
"""

OVERALL_SPEND_SQL = """
SELECT avg(amount) AS avg, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median FROM purchases
"""

VENUE_TAGS_SQL = """
SELECT amenid, amenity,
       CASE WHEN json_valid(tags) AND json_type(tags, '$.cuisine') = 'VARCHAR'
            THEN json_extract_string(tags, '$.cuisine') END AS cuisine
FROM amenities
"""

SPEND_BY_AMENITY_SQL = """
SELECT a.amenity, count(*) AS n, avg(p.amount) AS avg, quantile_cont(CAST(p.amount AS DOUBLE), 0.5) AS median
FROM purchases p JOIN amenities a ON p.amenid = a.amenid
GROUP BY a.amenity
"""

REGISTER_PURCHASE_PARTITIONS_SQL = """
SELECT pdate, count(*) AS purchases FROM purchases GROUP BY pdate
"""


def with_locality(customers: DataFrame, prefixes: Sequence[str] | DataFrame = LOCAL_PREFIXES) -> DataFrame:
    """Add ``is_local``: 1 when the postal code's first three characters are a
    listed prefix, else 0, also for a NULL code.

    A parameter list becomes an ``IN`` set evaluated in place (no join); a
    prefix table (column ``pcprefix``) is de-duplicated and left-joined.
    """
    prefix = F.substring(F.col("postalcode"), 1, 3)
    if isinstance(prefixes, DataFrame):
        return flag_membership(customers, prefix, prefixes, "pcprefix", "is_local")
    return customers.withColumn("is_local", F.when(prefix.isin(list(dict.fromkeys(prefixes))), 1).otherwise(0).cast("int"))


def local_customers(customers: DataFrame, prefixes: Sequence[str] | DataFrame = LOCAL_PREFIXES) -> DataFrame:
    """``custid, is_local`` of every customer (see :func:`with_locality`)."""
    return with_locality(customers, prefixes).select("custid", "is_local")


def counted_by_province(
    customers: DataFrame, purchases: DataFrame, payments: DataFrame, province: str = "ON"
) -> DataFrame:
    """Purchases of the province's customers paid with a method that belongs
    to the purchasing customer, with the method's ``mtype``."""
    locals_ = customers.where(F.col("province") == province).select("custid")
    p = purchases.join(locals_, "custid", "left_semi")
    return p.join(payments.select("pmid", "custid", "mtype"), ["pmid", "custid"], "inner")


def median_by_payment_type(
    customers: DataFrame, purchases: DataFrame, payments: DataFrame, province: str = "ON"
) -> DataFrame:
    """``mtype, median``: exact median purchase amount per payment type."""
    p = counted_by_province(customers, purchases, payments, province)
    return summarize_with_median(p, "mtype", "amount", n=None, avg=None)


def approx_median_by_payment_type(
    customers: DataFrame,
    purchases: DataFrame,
    payments: DataFrame,
    province: str = "ON",
    accuracy: int = 10_000,
) -> DataFrame:
    """``mtype, median, n``: a sketch-based median (rank error at most
    ``n / accuracy``) with one bounded-size sketch per group."""
    p = counted_by_province(customers, purchases, payments, province)
    return p.groupBy("mtype").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("double").alias("median"),
        F.count(F.lit(1)).alias("n"),
    )


def spend_by_locality(
    customers: DataFrame,
    purchases: DataFrame,
    prefixes: Sequence[str] | DataFrame = LOCAL_PREFIXES,
    province: str = "BC",
) -> DataFrame:
    """Purchases grouped by ``from_bc_non_local`` and ``from_local`` with
    ``n, avg, median``, ordered by median."""
    flags = with_locality(customers, prefixes).select("custid", "province", "is_local")
    p = purchases.select("custid", "amount").join(flags, "custid")
    p = p.select(
        ((F.col("is_local") == 0) & (F.col("province") == province)).alias("from_bc_non_local"),
        (F.col("is_local") == 1).alias("from_local"),
        "amount",
    )
    return summarize_with_median(p, ["from_bc_non_local", "from_local"], "amount").orderBy("median")


def tagged_venues(amenities: DataFrame, tag: str = "cuisine", like: str = "sushi", kind: str = "restaurant") -> DataFrame:
    """``amenid`` of venues of ``kind`` whose string tag contains ``like`` in any case."""
    value = json_string_field(F.col("tags"), f"$.{tag}")
    return amenities.where((F.col("amenity") == kind) & F.lower(value).contains(like.lower())).select("amenid")


def spend_at_tagged_venues(
    purchases: DataFrame,
    amenities: DataFrame,
    customers: DataFrame,
    tag: str = "cuisine",
    like: str = "sushi",
    kind: str = "restaurant",
    prefixes: Sequence[str] | DataFrame = LOCAL_PREFIXES,
) -> DataFrame:
    """``avg, median, is_local`` of purchases at qualifying venues, locals
    against visitors, ordered by ``is_local``."""
    p = purchases.select("custid", "amenid", "amount").join(tagged_venues(amenities, tag, like, kind), "amenid", "left_semi")
    p = p.join(local_customers(customers, prefixes), "custid")
    s = summarize_with_median(p, "is_local", "amount", n=None)
    return s.select("avg", "median", "is_local").orderBy("is_local")


def first_days(purchases: DataFrame, month: int = 8, last_day: int = 5) -> DataFrame:
    """Purchases of the first ``last_day`` days of ``month`` in every year.  On
    date-partitioned storage only the folders of those days are read."""
    return purchases.where((F.month("pdate") == month) & (F.dayofmonth("pdate") <= last_day))


def daily_spend(purchases: DataFrame, month: int = 8, last_day: int = 5) -> DataFrame:
    """``pdate, avg, median`` for each of the :func:`first_days`."""
    return summarize_with_median(first_days(purchases, month, last_day), "pdate", "amount", n=None).orderBy("pdate")


def purchase_date_span(purchases: DataFrame) -> DataFrame:
    """``days`` from the first to the last purchase date."""
    return purchases.agg(F.datediff(F.max("pdate"), F.min("pdate")).cast("int").alias("days"))


def customers_per_province(customers: DataFrame) -> DataFrame:
    """``n, province`` with ``n = count(province)``, so the NULL group is 0."""
    return customers.groupBy("province").agg(F.count("province").alias("n")).select("n", "province")


def overall_spend(purchases: DataFrame) -> DataFrame:
    """``avg, median`` of all amounts."""
    return summarize_with_median(purchases, [], "amount", n=None)


def venue_tags(amenities: DataFrame, tag: str = "cuisine") -> DataFrame:
    """``amenid, amenity, cuisine``: the string field of the open tag value."""
    return amenities.select("amenid", "amenity", json_string_field(F.col("tags"), f"$.{tag}").alias(tag))


def spend_by_amenity(purchases: DataFrame, amenities: DataFrame) -> DataFrame:
    """``amenity, n, avg, median`` per venue kind."""
    p = purchases.select("amenid", "amount").join(amenities.select("amenid", "amenity"), "amenid")
    return summarize_with_median(p, "amenity", "amount")


def load_star_schema(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    database: str,
    location: str,
) -> DataFrame:
    """Drop, re-create with declared types and bulk-load each input as
    ``<database>.<name>``; returns ``table_name, rows`` from the stored tables.

    ``amenities.tags`` is stored as a VARIANT parsed from its JSON text, so a
    missing field reads as NULL.
    """
    create_database(spark, database, location)
    counts = []
    for name in ("customers", "paymentmethods", "amenities", "purchases", "local_prefixes"):
        df = inputs[name]
        if name == "amenities":
            df = df.withColumn("tags", F.try_parse_json("tags"))
        counts.append((name, load_table(spark, f"{database}.{name}", df, STAR_DDL[name])))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def store_purchases_by_date(purchases: DataFrame, path: str) -> None:
    """Add purchases to ``path`` as ``pdate=<date>/`` folders.

    A range shuffle on (pdate, purchid) first gives each writer a contiguous
    run of dates, so the file count stays near the number of dates instead
    of writers x dates, and a busy date is still split over several writers.
    """
    # An explicit count keeps adaptive execution from merging the writers into one task that
    # opens every folder by itself.
    least = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writers = max(least, purchases.count() // PURCHASES_PER_WRITER)
    ranged = purchases.repartitionByRange(writers, "pdate", "purchid")
    ranged.write.mode("append").partitionBy("pdate").parquet(path)


def add_purchase_days(spark: SparkSession, purchases: DataFrame, path: str, table: str) -> list[str]:
    """Add the days that the folders of ``table`` at ``path`` lack, and return them.

    Days that are there are not read or written, so loading a day again changes nothing.
    A day has to be complete when it is first loaded.
    """
    known = {name.removeprefix("pdate=") for name in folder_names(spark, path)}
    missing = ~F.coalesce(F.col("pdate").cast("string"), F.lit(NO_DATE)).isin(*known) if known else F.lit(True)
    store_purchases_by_date(purchases.where(missing), path)
    folders = {name.removeprefix("pdate=") for name in folder_names(spark, path) if name.startswith("pdate=")}
    added = sorted(folders - known)
    add_partitions(spark, table, "pdate", [None if day == NO_DATE else day for day in added])
    return added


def register_purchase_partitions(spark: SparkSession, purchases: DataFrame, path: str, table: str) -> DataFrame:
    """Store purchases by date, expose the folders as an external table
    partitioned by ``pdate`` and add the partitions found; returns
    ``pdate, purchases`` counted through the table."""
    store_purchases_by_date(purchases, path)
    register_partitioned(spark, table, path, STAR_DDL["purchases"], ["pdate"])
    return spark.table(table).groupBy("pdate").agg(F.count(F.lit(1)).alias("purchases"))


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break a declared key or reference: ``table_name, column_name, rule``
    and ``broken_row`` (the row as JSON), once per rule that a row breaks.

    ``key``: the value is null or stands in another row too.  ``reference``: a value that
    the other table lacks.  ``owner``: a payment method that is not the buyer's.
    """

    def tagged(rows: DataFrame, table: str, column: str, rule: str) -> DataFrame:
        names = [F.lit(v).alias(n) for n, v in zip(("table_name", "column_name", "rule"), (table, column, rule))]
        return rows.select(*names, F.to_json(F.struct(*tables[table].columns)).alias("broken_row"))

    found = []
    for table, column, rule in KEY_RULES:
        rows = tables[table]
        if rule == "key":
            repeated = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(column)
            broken = rows.where(F.col(column).isNull()).unionByName(rows.join(repeated, column, "left_semi"))
        elif rule == "reference":
            broken = rows.where(F.col(column).isNotNull()).join(tables[KEY_HOLDERS[column]].select(column), column, "left_anti")
        else:
            methods = tables[KEY_HOLDERS[column]].select(column, "custid")
            broken = rows.join(methods, column, "left_semi").join(methods, [column, "custid"], "left_anti")
        found.append(tagged(broken, table, column, rule))
    return reduce(DataFrame.unionAll, found)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, tables_dir, n) for n in ("customers", "paymentmethods", "amenities", "purchases")}


def run_load_star_schema(
    spark: SparkSession,
    tables_dir: str,
    database: str = "corvid_star",
    local_areas: Sequence[tuple[str, str]] = LOCAL_AREAS,
) -> DataFrame:
    """Load the warehouse; ``local_areas`` are the (city, prefix) rows of ``local_prefixes``."""
    inputs = _tables(spark, tables_dir)
    inputs["local_prefixes"] = spark.createDataFrame(list(local_areas), STAR_DDL["local_prefixes"])
    return load_star_schema(spark, inputs, database, work_path(spark, "star_schema"))


def run_register_purchase_partitions(
    spark: SparkSession, tables_dir: str, table: str = "purchases_by_date"
) -> DataFrame:
    purchases = read_table(spark, tables_dir, "purchases")
    return register_purchase_partitions(spark, purchases, work_path(spark, "purchases_by_date"), table)


def drop_star_schema(spark: SparkSession, database: str, external: Sequence[tuple[str, str]] = (), views: Sequence[str] = ()) -> DataFrame:
    """Drop the views, the external tables and the database (with its
    managed tables); external files stay.  Returns ``object_name, kind,
    existed, exists_after``; for each external table a ``files`` row tells
    whether its folder still holds the data."""
    external_tables = [t for t, _ in external]
    done = drop_tables(spark, tables=external_tables, views=views, databases=[database])
    rows = []
    for name, kind, existed in done:
        after = spark.catalog.databaseExists(name) if kind == "database" else spark.catalog.tableExists(name)
        rows.append((name, kind, existed, after))
    for table, path in external:
        kept = not spark.read.parquet(path).limit(1).isEmpty()
        rows.append((path, "files", True, kept))
    return spark.createDataFrame(rows, "object_name string, kind string, existed boolean, exists_after boolean")


def run_drop_star_schema(spark: SparkSession, tables_dir: str, database: str = "corvid_star") -> DataFrame:
    """Tear down the warehouse that :func:`run_load_star_schema` left and report what was
    dropped.  Only where there is none, one is loaded first."""
    if not spark.catalog.databaseExists(database):
        run_load_star_schema(spark, tables_dir, database)
    return drop_star_schema(spark, database)


def run_warehouse_key_audit(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """``table_name, column_name, rule, broken``: how many rows break each rule; the rows
    themselves are written to ``quarantine``."""
    path = quarantine or work_path(spark, "key_violations")
    key_violations(_tables(spark, tables_dir)).write.parquet(path)
    names = ["table_name", "column_name", "rule"]
    counts = spark.read.parquet(path).groupBy(*names).agg(F.count(F.lit(1)).alias("broken"))
    return spark.createDataFrame(KEY_RULES, names).join(counts, names, "left").fillna(0, ["broken"])


def run_median_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return median_by_payment_type(t["customers"], t["purchases"], t["paymentmethods"])


def run_approx_median_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return approx_median_by_payment_type(t["customers"], t["purchases"], t["paymentmethods"])


def run_local_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return local_customers(read_table(spark, tables_dir, "customers"))


def run_spend_by_locality(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return spend_by_locality(t["customers"], t["purchases"])


def run_spend_at_tagged_venues(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return spend_at_tagged_venues(t["purchases"], t["amenities"], t["customers"])


def run_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_spend(read_table(spark, tables_dir, "purchases"))


def run_purchase_date_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_date_span(read_table(spark, tables_dir, "purchases"))


def run_customers_per_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_per_province(read_table(spark, tables_dir, "customers"))


def run_overall_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overall_spend(read_table(spark, tables_dir, "purchases"))


def run_venue_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return venue_tags(read_table(spark, tables_dir, "amenities"))


def run_spend_by_amenity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return spend_by_amenity(t["purchases"], t["amenities"])


LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL SELECT 'paymentmethods', count(*) FROM paymentmethods
UNION ALL SELECT 'amenities', count(*) FROM amenities
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'local_prefixes', {len(LOCAL_AREAS)}
"""
