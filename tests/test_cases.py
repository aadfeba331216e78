"""Small hand-made cases for each job family, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from corvid.functions.colour import rgb_to_hsv, rgb_to_lab
from corvid.functions.logs import parse_access_log
from corvid.operators import graph as g
from corvid.operators.grouping import (
    flag_membership,
    steps_to_threshold,
    summarize_with_median,
    with_previous_day,
)
from corvid.operators.stats import linear_fit, pearson
from corvid.plans import comments, pageviews, text, warehouse, weather
from corvid.plans.points import batch_linear_fit
from corvid.sources.store import upsert_by_key

HOUR_FILE = "pagecounts-20160801-120000"


def _pages(spark, rows):
    return spark.createDataFrame(rows, "file_name string, language string, title string, views bigint, bytes bigint")


def test_hour_leaders_skip_main_special_and_other_languages(spark):
    views = _pages(
        spark,
        [
            (HOUR_FILE, "en", "Simple_page", 1, 10),
            (HOUR_FILE, "en", "Popular_page", 10, 10),
            (HOUR_FILE, "en", "Main_Page", 15, 10),
            (HOUR_FILE, "en", "Special:Search", 20, 10),
            (HOUR_FILE, "fr", "Page_fr", 17, 10),
            (HOUR_FILE, "en", "Null_views", None, None),
            ("not-a-stamp", "en", "Unstamped", 99, 10),
        ],
    )
    assert [tuple(r) for r in pageviews.hourly_max_views(views).collect()] == [("20160801-12", 10)]
    assert [tuple(r) for r in pageviews.hourly_top_page(views).collect()] == [("20160801-12", 10, "Popular_page")]


def test_hour_ties(spark):
    views = _pages(
        spark,
        [(HOUR_FILE, "en", "A", 9, 1), (HOUR_FILE, "en", "B", 9, 1), (HOUR_FILE, "en", "B", 9, 1), (HOUR_FILE, "en", "main_page", 3, 1)],
    )
    assert pageviews.hourly_top_page(views).collect()[0]["title"] == "B"
    assert [r["title"] for r in pageviews.hourly_top_pages(views).collect()] == ["A", "B", "B"]
    assert pageviews.hourly_top_pages_list(views).collect()[0]["titles"] == ["A", "B"]
    leaders = pageviews.hourly_language_leaders(views).collect()
    assert sorted(r["title"] for r in leaders) == ["A", "B"]


def test_word_count_example(spark):
    docs = spark.createDataFrame([("It's a_b, IT été!",), (None,)], "text string")
    got = {r["word"]: r["n"] for r in text.word_count(docs).collect()}
    assert got == {"it": 2, "s": 1, "a": 1, "b": 1, "été": 1}


def test_word_count_raw_keeps_case_and_non_ascii_spaces(spark):
    docs = spark.createDataFrame([("The the\u00a0x\tThe\u000bend ",), ("",)], "text string")
    got = [tuple(r) for r in text.word_count_raw(docs).collect()]
    assert got == [("The", 2), ("end", 1), ("the\u00a0x", 1)]


def _comments(spark, rows):
    return spark.createDataFrame(rows, "id string, subreddit string, score bigint, author string")


def test_means_and_relative_scores(spark):
    df = _comments(
        spark,
        [("1", "a", 4, "x"), ("2", "a", 2, None), ("3", "a", -3, "y"), ("4", "b", -1, "z"), ("5", "b", 1, "z"),
         ("6", "c", None, "w"), ("7", None, 5, "v")],
    )
    means = {r["subreddit"]: r["avg_score"] for r in comments.community_averages(df).collect()}
    assert means == {"a": 1.0, "b": 0.0}
    rel = [tuple(r) for r in comments.relative_scores(df).collect()]
    assert rel == [(4.0, "x"), (2.0, None), (-3.0, "y")]
    best = [tuple(r) for r in comments.best_relative_comment(df).collect()]
    assert best == [("a", "1", "x", 4, 4.0)]


def test_split_comments_polarity(spark):
    df = _comments(spark, [("1", "Eel", 1, "p"), ("2", "Eel", 0, "q"), ("3", "Eel", -1, None), ("4", "cat", 5, "r")])
    got = sorted(tuple(r) for r in comments.split_comments(df).collect())
    assert got == [("Eel", -1, None, "negative"), ("Eel", 0, "q", "negative"), ("Eel", 1, "p", "positive")]


def test_validate_comments_partitions_rows(spark):
    rows = [
        ("1", "a", 1, "1700000000"),
        ("2", "a", 1, " 1700000000 "),
        ("3", "a", 1, "1700000000.0"),
        ("4", None, 1, "1700000000"),
        ("5", "a", None, "junk"),
    ]
    df = spark.createDataFrame(rows, "id string, subreddit string, score bigint, created_utc string").withColumn("author", F.lit("u"))
    valid, bad = comments.validate_comments(df)
    assert sorted(r["id"] for r in valid.collect()) == ["1", "2"]
    assert valid.collect()[0]["created"] == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [("3", "created_utc"), ("4", "subreddit"), ("5", "score")]


def test_upsert_keeps_newest_and_is_repeatable(spark):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id int, data string, ts int")
    updates = spark.createDataFrame([(2, "c", 2), (3, "d", 2)], "id int, data string, ts int")
    once = upsert_by_key(base, updates, ["id"], [F.col("ts")])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a", 1), (2, "c", 2), (3, "d", 2)]
    twice = upsert_by_key(once, updates.unionByName(base), ["id"], [F.col("ts")])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_merge_comment_versions_in_batches(spark):
    cols = "id string, subreddit string, author string, score bigint, retrieved_on bigint, edited string"
    rows = [("x", "a", "u", 1, 10, "false"), ("x", "a", "u", 5, 20, "false"), ("x", "a", "u", None, 20, "false"),
            ("y", "b", None, 2, 5, "false")]
    all_rows = spark.createDataFrame(rows, cols)
    empty = all_rows.limit(0)
    at_once = comments.merge_comment_versions(empty, all_rows)
    first = comments.merge_comment_versions(empty, spark.createDataFrame(rows[2:], cols))
    in_two = comments.merge_comment_versions(first, spark.createDataFrame(rows[:2], cols))
    assert sorted(tuple(r) for r in at_once.collect()) == sorted(tuple(r) for r in in_two.collect())
    assert {r["id"]: r["score"] for r in at_once.collect()} == {"x": 5, "y": 2}


def test_widest_range_ties_and_flags(spark):
    rows = [
        ("s1", "20230101", "TMAX", 250, None), ("s1", "20230101", "TMIN", 11, None),
        ("s2", "20230101", "TMAX", 139, None), ("s2", "20230101", "TMIN", -100, None),
        ("s3", "20230101", "TMAX", 400, None),
        ("s4", "20230101", "TMAX", 500, "X"), ("s4", "20230101", "TMIN", 0, None),
    ]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    got = [tuple(r) for r in weather.widest_daily_range(obs).collect()]
    assert got == [("20230101", "s1", 23.9), ("20230101", "s2", 23.9)]
    pairs = weather.station_day_pairs(obs).collect()
    assert sorted(r["station"] for r in pairs) == ["s1", "s2"]


def test_weather_etl_prefix_kind_and_flag(spark):
    rows = [("CA1", "20230101", "TMAX", 123, None), ("CA1", "20230101", "TMAX", 123, None),
            ("ca2", "20230101", "TMAX", 5, None), ("CA3", "20230101", "TMIN", 5, None), ("CA4", "20230101", "TMAX", 5, "S")]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    assert [tuple(r) for r in weather.weather_etl(obs).collect()] == [("CA1", "20230101", 12.3)] * 2


def test_steps_to_threshold(spark):
    df = spark.createDataFrame([("a", 1, 0.5), ("a", 2, 0.5), ("a", 3, 0.5), ("b", 1, 0.25)], "k string, o int, v double")
    got = {r["k"]: (r["steps"], r["reached"]) for r in steps_to_threshold(df, "k", "o", "v", 1.0).collect()}
    assert got == {"a": (2, 2), "b": (None, None)}


def test_days_to_rain_total_takes_greatest_reading_per_day(spark):
    rows = [("s", "20230102", "PRCP", 600, None), ("s", "20230101", "PRCP", 300, None), ("s", "20230101", "PRCP", 500, None),
            ("s", "20230103", "PRCP", 900, "X"), ("t", "20230101", "PRCP", 1, None)]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    got = {r["station"]: (r["steps"], r["reached_date"]) for r in weather.days_to_rain_total(obs).collect()}
    assert got == {"s": (2, "20230102"), "t": (None, None)}


# Made-up log lines for the test, including deliberately broken ones.
LOG_LINES = [
    'h1 - - [01/Aug/1995:00:00:01 -0400] "GET /a.html HTTP/1.0" 200 100',
    'h1 - - [01/Aug/1995:00:00:02 -0400] "GET /b.html HTTP/1.0" 200 -',
    'h2 - - [31/Feb/1995:00:00:03 -0400] "GET /c.html HTTP/1.0" 200 50',
    'h3 - - [01/aug/1995:00:00:04 -0400] "get /d.html HTTP/1.0" 200 7',
    "junk line",
    "",
    'h4 - - [02/AUG/1995:02:30:00 +0000] "POST /e HTTP/1.1" 404 0\n',
]


def test_parse_access_log(spark):
    lines = spark.createDataFrame([(x,) for x in LOG_LINES], "line string")
    got = [tuple(r) for r in parse_access_log(lines).orderBy("host").collect()]
    assert got == [
        ("h1", dt.datetime(1995, 8, 1, 0, 0, 1), "/a.html", 100, True),
        ("h2", dt.datetime(1970, 1, 1), "/c.html", 50, False),
    ]


def test_pearson_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0), (3.0, 30.0)], "x double, y double")
    row = pearson(df, "x", "y").collect()[0]
    assert row["n"] == 3 and math.isclose(row["r"], 1.0) and math.isclose(row["r2"], 1.0)
    const = spark.createDataFrame([(1.0, 10.0), (1.0, 20.0)], "x double, y double")
    row = pearson(const, "x", "y").collect()[0]
    assert row["r"] is None and row["r2"] is None
    one = pearson(spark.createDataFrame([(1.0, 2.0)], "x double, y double"), "x", "y").collect()[0]
    assert one["n"] == 1 and one["r"] is None


def test_median_even_count_and_groups(spark):
    df = spark.createDataFrame(
        [("g", Decimal("1.01")), ("g", Decimal("1.02")), ("h", Decimal("5.00")), ("h", None), ("h", Decimal("1.00")), ("h", Decimal("9.00"))],
        "k string, amount decimal(7,2)",
    )
    got = {r["k"]: (r["n"], r["avg"], r["median"]) for r in summarize_with_median(df, "k", "amount").collect()}
    assert got["g"] == (2, 1.015, 1.015)
    assert got["h"] == (3, 5.0, 5.0)
    overall = summarize_with_median(df, [], "amount", n=None).collect()[0]
    assert overall["median"] == 1.02


def test_flag_membership_repeated_prefix_and_null(spark):
    cust = spark.createDataFrame([("c1", "V5K1A1"), ("c2", None), ("c3", "V6X")], "custid string, postalcode string")
    lookup = spark.createDataFrame([("V5K",), ("V5K",), (None,)], "pcprefix string")
    got = sorted(tuple(r) for r in warehouse.local_customers(cust, lookup).collect())
    assert got == [("c1", 1), ("c2", 0), ("c3", 0)]
    listed = sorted(tuple(r) for r in warehouse.local_customers(cust, ["V5K", "V5K", "V6X"]).collect())
    assert listed == [("c1", 1), ("c2", 0), ("c3", 1)]
    flagged = flag_membership(cust, F.substring("postalcode", 1, 3), lookup, "pcprefix", "f", broadcast=True)
    assert flagged.count() == 3


def test_previous_day_only_after_consecutive_days(spark):
    df = spark.createDataFrame(
        [("s", dt.date(2023, 1, 1), 1.0), ("s", dt.date(2023, 1, 2), 2.0), ("s", dt.date(2023, 1, 4), 4.0)],
        "station string, date date, tmax double",
    )
    got = [tuple(r) for r in with_previous_day(df, "station", "date", "tmax", "y").collect()]
    assert got == [("s", dt.date(2023, 1, 2), 2.0, 1.0)]


def test_linear_fit_and_messages(spark):
    msgs = spark.createDataFrame(
        [(b"0 1",), (b" 1 3 ",), (b"2 5",), (b"junk",), (b"1 2 3",), (b"4",), (b"",), (b"-1.5 +2",)], "value binary"
    )
    row = batch_linear_fit(msgs.limit(3)).collect()[0]
    assert row["n"] == 3 and math.isclose(row["slope"], 2.0) and math.isclose(row["intercept"], 1.0)
    assert batch_linear_fit(msgs).collect()[0]["n"] == 4
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    row = linear_fit(flat, "x", "y").collect()[0]
    assert row["slope"] is None and row["intercept"] is None


def test_colour_spaces(spark):
    df = spark.createDataFrame([(255, 0, 0), (0, 0, 0), (255, 255, 255), (255, 255, 0), (255, 0, 255), (51, 51, 51)], "r int, g int, b int")
    lab = [tuple(round(x, 2) for x in (r["lab_l"], r["lab_a"], r["lab_b"])) for r in rgb_to_lab(df).collect()]
    assert lab[0] == (53.24, 80.09, 67.2)
    assert all(abs(x) < 0.01 for x in lab[1])
    assert abs(lab[2][0] - 100) < 0.01 and abs(lab[2][1]) < 0.01 and abs(lab[2][2]) < 0.01
    hsv = [(r["h"], r["s"], r["v"]) for r in rgb_to_hsv(df).collect()]
    expect = [(0, 1, 1), (0, 0, 0), (0, 0, 1), (1 / 6, 1, 1), (5 / 6, 1, 1), (0, 0, 0.2)]
    for got, want in zip(hsv, expect):
        assert all(abs(a - b) < 1e-9 for a, b in zip(got, want)), (got, want)


SAMPLE_GRAPH = ["1: 3 5", "2: 4", "3: 2 5", "4: 3", "5:", "6: 1 5", "junk", "  7 :  8  8 7 "]


def _graph(spark):
    return spark.createDataFrame([(x,) for x in SAMPLE_GRAPH], "line string")


def test_bfs_sample(spark, tmp_dir):
    edges = g.link_edges(_graph(spark))
    assert sorted(tuple(r) for r in edges.where("src = 7").collect()) == [(7, 7), (7, 8)]
    res = g.bfs_distances(spark, edges, 1, tmp_dir + "/a")
    got = sorted((tuple(r) for r in res.distances.collect()), key=lambda r: (r[2], r[0]))
    assert got == [(1, None, 0), (3, 1, 1), (5, 1, 1), (2, 3, 2), (4, 2, 3)]
    snaps = g.snapshots(res.distances).collect()
    assert len({r["round"] for r in snaps}) == 6
    reach = sorted(tuple(r) for r in g.reach_by_distance(res.distances).collect())
    assert reach == [(0, 1), (1, 2), (2, 1), (3, 1)]


def test_shortest_paths(spark, tmp_dir):
    edges = g.link_edges(_graph(spark))

    def path(source, target, hops=6, sub="p"):
        res = g.bfs_distances(spark, edges, source, f"{tmp_dir}/{sub}{source}{target}{hops}", hops, target)
        return [r["node"] for r in g.shortest_path(spark, res, target).orderBy("step").collect()]

    assert path(1, 4) == [1, 3, 2, 4]
    assert path(1, 6) == []
    assert path(1, 1) == [1]
    assert path(1, 4, hops=2) == []


def test_node_degrees_sample(spark):
    got = {r["node"]: (r["out_degree"], r["in_degree"]) for r in g.node_degrees(_graph(spark)).collect()}
    assert got[5] == (0, 3) and got[7] == (2, 1) and got[8] == (0, 1) and got[6] == (2, 0)


def test_spend_by_locality_flags(spark):
    cust = spark.createDataFrame(
        [("c1", "BC", "V5K1A1"), ("c2", "BC", "V0N1A1"), ("c3", None, "X0X"), ("c4", "ON", None)],
        "custid string, province string, postalcode string",
    )
    purchases = spark.createDataFrame(
        [("c1", Decimal("1.00")), ("c2", Decimal("2.00")), ("c3", Decimal("3.00")), ("c4", Decimal("4.00")), ("zz", Decimal("9.00"))],
        "custid string, amount decimal(7,2)",
    )
    got = {(r[0], r[1]): r["n"] for r in warehouse.spend_by_locality(cust, purchases).collect()}
    assert got == {(False, True): 1, (True, False): 1, (None, False): 1, (False, False): 1}


def test_tagged_venues_rules(spark):
    # Made-up tag values, including invalid JSON on purpose.
    rows = [("a1", "restaurant", '{"cuisine": "japanese;SUSHI"}'), ("a2", "restaurant", '{"cuisine": ["sushi"]}'),
            ("a3", "cafe", '{"cuisine": "sushi"}'), ("a4", "restaurant", "not json"), ("a5", "restaurant", None),
            ("a6", "restaurant", "{}"), ("a7", "restaurant", '{"cuisine": "su\\u0073hi"}')]
    amen = spark.createDataFrame(rows, "amenid string, amenity string, tags string")
    assert sorted(r["amenid"] for r in warehouse.tagged_venues(amen).collect()) == ["a1", "a7"]
    tags = {r["amenid"]: r["cuisine"] for r in warehouse.venue_tags(amen).collect()}
    assert tags["a2"] is None and tags["a7"] == "sushi" and tags["a4"] is None


def test_truncated_points(spark):
    from corvid.plans.points import points

    msgs = spark.createDataFrame([(b"3.7 -2.9",), (b"-0.5 4",)], "value binary")
    assert [tuple(r) for r in points(msgs, truncate=True).collect()] == [(3.0, -2.0), (-0.0, 4.0)]


def test_monthly_extremes_ties_take_earliest_date(spark):
    rows = [("s", "20230105", "TMAX", 300, None), ("s", "20230102", "TMAX", 300, None), ("s", "20230103", "TMIN", -50, None),
            ("s", "20230104", "TMIN", -50, None), ("s", "20230201", "TMAX", 10, None), ("s", "20230101", "TMAX", 900, "X")]
    obs = spark.createDataFrame(rows, "station string, date string, observation string, value int, qflag string")
    got = sorted(tuple(r) for r in weather.station_monthly_extremes(obs).collect())
    assert got == [("s", "202301", 30.0, "20230102", -5.0, "20230103"), ("s", "202302", 1.0, "20230201", None, None)]


def test_score_spread(spark):
    df = _comments(spark, [("1", "a", 1, "x"), ("2", "a", 3, "x"), ("3", "b", 7, None), ("4", "a", None, "y")])
    got = {r["subreddit"]: (r["n"], r["avg_score"], r["median_score"], r["stddev_score"]) for r in comments.community_score_spread(df).collect()}
    assert got == {"a": (2, 2.0, 2.0, 1.0), "b": (1, 7.0, 7.0, 0.0)}


def test_pair_measures_multiplies_copies(spark):
    from corvid.operators.grouping import pair_measures

    rows = [("k", "A", 1), ("k", "A", 1), ("k", "A", 2), ("k", "B", 5), ("k", "B", 5), ("j", "A", 3)]
    df = spark.createDataFrame(rows, "key string, kind string, v int")
    pairs = pair_measures(df, ["key"], "kind", "v", "A", "B", "a", "b")
    assert sorted(tuple(r) for r in pairs.collect()) == [("k", 1, 5)] * 4 + [("k", 2, 5)] * 2
    counted = pair_measures(df, ["key"], "kind", "v", "A", "B", "a", "b", copies="n")
    assert sorted(tuple(r) for r in counted.collect()) == [("k", 1, 5, 4), ("k", 2, 5, 2)]


def test_tree_depths_chain_orphan_and_loop(spark, tmp_dir):
    from corvid.operators.graph import tree_depths

    chain = [("c0", "t3_root")] + [(f"c{i}", f"c{i - 1}") for i in range(1, 40)]
    odd = [("o1", "gone"), ("o2", "o1"), ("x1", "x2"), ("x2", "x1"), ("x3", "x2")]
    nodes = spark.createDataFrame(chain + odd, "node string, parent string")
    got = {r["node"]: r["depth"] for r in tree_depths(spark, nodes, "t3_", tmp_dir).collect()}
    assert all(got[f"c{i}"] == i for i in range(40))
    assert got["o1"] is None and got["o2"] is None
    assert got["x1"] is None and got["x2"] is None and got["x3"] is None


def test_arg_extremes_break_ties_by_payload(spark):
    from corvid.operators.grouping import argmax_by, argmin_by

    df = spark.createDataFrame(
        [("k", 1, "b"), ("k", 1, "a"), ("k", 3, "c"), ("k", 3, "d"), ("j", None, "z"), (None, 9, "y")],
        "key string, v int, p string",
    )
    assert [tuple(r) for r in argmax_by(df, "key", "v", "p").collect()] == [("k", 3, "d")]
    assert [tuple(r) for r in argmin_by(df, "key", "v", "p").collect()] == [("k", 1, "a")]
