"""Customers' habits: how long they keep buying, and where else they might buy."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.slices import before_slice, join_slices, stored_slices
from corvid.session import ensure_checkpoint_dir, work_path
from corvid.sources.tables import read_table

CUSTOMER_RETENTION_SQL = """
WITH months AS (SELECT DISTINCT custid, date_trunc('month', pdate)::DATE AS month FROM purchases),
cohorts AS (SELECT custid, min(month) AS cohort FROM months GROUP BY custid),
sizes AS (SELECT cohort, count(*) AS customers FROM cohorts GROUP BY cohort),
grid AS (
  SELECT cohort, customers, unnest(range(cohort, (SELECT max(month) FROM months) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month FROM sizes
),
active AS (SELECT cohort, month, count(*) AS active FROM months JOIN cohorts USING (custid) GROUP BY cohort, month)
SELECT cohort, datediff('month', cohort, month)::INTEGER AS months_after, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS share
FROM grid LEFT JOIN active USING (cohort, month)
"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """``cohort, months_after, customers, active, share``: of the customers who first bought in
    a month, how many bought in each month from then to the last one of the table.

    Purchases are reduced to one row per customer and month before anything is joined.
    """
    months = purchases.where("pdate IS NOT NULL").select("custid", F.trunc("pdate", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("custid")).alias("cohort")
    active = months.select("month", cohort).groupBy("cohort", "month").agg(F.count("*").alias("active"))
    last = purchases.agg(F.trunc(F.max("pdate"), "month")).scalar()
    sizes = active.where("month = cohort").select("cohort", F.col("active").alias("customers"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))))
    found = grid.join(active, ["cohort", "month"], "left").fillna(0, ["active"])
    after = F.round(F.months_between("month", "cohort")).cast("int").alias("months_after")
    return found.select("cohort", after, "customers", "active", (F.col("active") / F.col("customers")).alias("share"))


def numbered_values(df: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of ``column`` with an integer of its own, counted from 1 over all
    tasks."""
    values = stored_slices(df.select(column).distinct(), [], [column])
    place = F.row_number().over(Window.partitionBy("slice").orderBy(column))
    slices = values.groupBy("slice").agg(F.count("*").alias("n")).withColumn("before", before_slice("n", []))
    return join_slices(values, slices, []).select(column, (F.col("before") + place).cast("int").alias(number))


def venue_recommendations(purchases: DataFrame, path: str, n: int = 5, rank: int = 4, seed: int = 42) -> DataFrame:
    """``custid, position, amenid, score``: for each customer the ``n`` venues they have not
    bought at that suit them best, or all if fewer are left.

    Customers and venues get factors (alternating least squares on how often they met), so
    venues score high that customers of similar habits use.  Few factors describe shared habits;
    more would learn each customer's own list by heart.  A customer's own venues usually
    lead the list, so more are asked for than wanted, and again twice as many for those who
    still lack some.  Steps are stored under ``path``.
    """
    spark = purchases.sparkSession
    ensure_checkpoint_dir(spark)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    customers = kept(numbered_values(purchases, "custid", "customer"), "customers")
    venues = kept(numbered_values(purchases, "amenid", "venue"), "venues")
    met = purchases.groupBy("custid", "amenid").agg(F.count("*").cast("float").alias("times"))
    met = kept(met.join(customers, "custid").join(venues, "amenid").select("customer", "venue", "times"), "met")
    model = ALS(userCol="customer", itemCol="venue", ratingCol="times", implicitPrefs=True, rank=rank, alpha=10.0, regParam=0.1, seed=seed).fit(met)

    count = venues.count()
    known = met.groupBy("customer").agg(F.count("*").alias("known"))
    waiting = kept(known.select("customer", F.least(F.lit(n), count - F.col("known")).alias("wanted")).where("wanted > 0"), "waiting")
    asked, found = 4 * n, []
    while not waiting.isEmpty():
        listed = model.recommendForUserSubset(waiting, min(asked, count)).select("customer", F.posexplode("recommendations").alias("at", "r"))
        new = listed.select("customer", "at", "r.venue", "r.rating").join(met, ["customer", "venue"], "left_anti")
        place = F.row_number().over(Window.partitionBy("customer").orderBy("at"))
        ranked = kept(new.withColumn("position", place).join(waiting, "customer").where("position <= wanted"), f"asked={asked}")
        done = ranked.where("position = wanted").select("customer")
        found.append(ranked.join(done, "customer", "left_semi"))
        waiting = kept(waiting.join(done, "customer", "left_anti"), f"waiting={asked}")
        asked *= 2
    rows = spark.createDataFrame([], "customer int, venue int, rating float, position int")
    for part in found:
        rows = rows.unionByName(part.select(*rows.columns))
    named = rows.join(customers, "customer").join(venues, "venue")
    return named.select("custid", "position", "amenid", F.col("rating").cast("double").alias("score"))


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "purchases", ["custid", "pdate"]))


def run_venue_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = read_table(spark, tables_dir, "purchases", ["custid", "amenid"])
    return venue_recommendations(purchases, work_path(spark, "venue_recommendations"))
