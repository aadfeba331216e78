"""Venue suggestions: held-out venues come back, groups stay apart, and nobody gets less than
there is."""

from __future__ import annotations

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from corvid.plans.customers import venue_recommendations
from corvid.sources.tables import read_table


def test_held_out_venues_are_suggested(spark, tmp_dir):
    purchases = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "purchases", ["custid", "amenid"])
    pairs = purchases.distinct()
    drawn = F.row_number().over(Window.partitionBy("custid").orderBy(F.md5(F.concat("custid", "amenid")))).alias("at")
    several = pairs.select("*", drawn, F.count("*").over(Window.partitionBy("custid")).alias("n")).where("at = 1 AND n > 1").cache()
    left = purchases.join(several, ["custid", "amenid"], "left_anti")
    found = venue_recommendations(left, f"{tmp_dir}/venues")
    hits = found.join(several, ["custid", "amenid"]).count()
    venues = left.select("amenid").distinct().count()
    by_chance = several.select(F.sum(5 / (venues - F.col("n") + 1))).first()[0]
    assert several.count() >= 500 and hits >= 2 * by_chance, (hits, by_chance)
    assert found.join(left, ["custid", "amenid"], "left_semi").isEmpty()
    shape = found.groupBy("custid").agg(F.count_distinct("amenid").alias("n"), F.max("position").alias("last"))
    assert shape.where("n <> 5 OR last <> 5").isEmpty() and shape.count() == left.select("custid").distinct().count()
    before = F.lag("score").over(Window.partitionBy("custid").orderBy("position")).alias("before")
    assert found.select("score", before).where("score > before").isEmpty()


def test_groups_without_a_common_venue_stay_apart(spark, tmp_dir):
    rng = random.Random(2)
    rows = [(f"{group}{n}", f"{group}-venue{rng.randrange(20)}") for group in "ab" for n in range(60) for _ in range(8)]
    found = venue_recommendations(spark.createDataFrame(rows, "custid string, amenid string"), f"{tmp_dir}/venues").collect()
    own = [row.custid[0] == row.amenid[0] for row in found]
    assert len(own) == 600 and sum(own) >= 0.9 * len(own)


def test_few_venues_left(spark, tmp_dir):
    rows = [("nearly everywhere", f"v{n}") for n in range(37)] + [("everywhere", f"v{n}") for n in range(40)] + [("once", "v39")] * 3
    found = venue_recommendations(spark.createDataFrame(rows, "custid string, amenid string"), f"{tmp_dir}/venues").collect()
    assert {row.amenid for row in found if row.custid == "nearly everywhere"} == {"v37", "v38", "v39"}
    assert sorted((row.custid, row.position) for row in found) == [("nearly everywhere", n) for n in (1, 2, 3)] + [("once", n) for n in range(1, 6)]
