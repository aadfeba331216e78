"""Laws the jobs promise: stream batch splits and restarts, unique ids,
reader round trips, repeatable loads, sketch accuracy and plan shape."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from corvid.plans import comments, pageviews, warehouse, weather, weblogs
from corvid.sources import files
from corvid.sources.tables import (
    ACCESS_LOG_SCHEMA,
    COMMENT_SCHEMA,
    POINT_MESSAGE_SCHEMA,
    WEATHER_SCHEMA,
    read_table,
)
from corvid.streaming import comments as s_comments
from corvid.streaming import logs as s_logs
from corvid.streaming import points as s_points
from corvid.streaming.sinks import batch_folder_writer, current_folders, latest_rows


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_fit_batches_and_restart(spark, tmp_dir):
    src = f"{tmp_dir}/messages"
    schema = POINT_MESSAGE_SCHEMA

    def add(values, offset):
        rows = [(offset + i, 0, None, v.encode()) for i, v in enumerate(values)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)

    add(["0 1", "1 3"], 0)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    s_points.start_running_fit(stream, f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    first = s_points.current_fit(spark, f"{tmp_dir}/out").collect()[0]
    assert (first["n"], round(first["slope"], 9), round(first["intercept"], 9)) == (2, 2.0, 1.0)
    add(["2 5", "junk"], 2)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    s_points.start_running_fit(stream, f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    second = s_points.current_fit(spark, f"{tmp_dir}/out").collect()[0]
    assert (second["n"], round(second["slope"], 9), round(second["intercept"], 9)) == (3, 2.0, 1.0)
    assert len([d for d in os.listdir(f"{tmp_dir}/out") if d.startswith("batch=")]) == 2


def _split_files(spark, df, path, parts):
    for i in range(parts):
        df.where(F.abs(F.hash(*df.columns)) % parts == i).coalesce(1).write.mode("append").parquet(path)


def test_streaming_averages_survive_restart(spark, sf001, tmp_dir):
    table = read_table(spark, sf001, "comments")
    src = f"{tmp_dir}/comments"
    _split_files(spark, table, src, 2)

    def reader():
        return spark.readStream.schema(COMMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)

    s_comments.start_community_averages(reader(), f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    table.where(F.col("score").isNotNull()).limit(500).coalesce(1).write.mode("append").parquet(src)
    s_comments.start_community_averages(reader(), f"{tmp_dir}/out", f"{tmp_dir}/ck").awaitTermination()
    expected = comments.community_averages(spark.read.schema(COMMENT_SCHEMA).parquet(src))
    got = {r[0]: r[1] for r in s_comments.current_averages(spark, f"{tmp_dir}/out").collect()}
    want = {r[0]: r[1] for r in expected.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_streaming_log_load_restart_no_duplicates(spark, sf001, tmp_dir):
    table = read_table(spark, sf001, "access_log")
    src = f"{tmp_dir}/logs"
    _split_files(spark, table, src, 2)

    def reader():
        return spark.readStream.schema(ACCESS_LOG_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)

    s_logs.start_log_load(reader(), f"{tmp_dir}/t", f"{tmp_dir}/ck").awaitTermination()
    _split_files(spark, table, src, 1)
    s_logs.start_log_load(reader(), f"{tmp_dir}/t", f"{tmp_dir}/ck").awaitTermination()
    loaded = spark.read.parquet(f"{tmp_dir}/t")
    parsed = weblogs.parsed_lines(spark.read.schema(ACCESS_LOG_SCHEMA).parquet(src)).count()
    assert loaded.count() == parsed
    assert loaded.select("id").distinct().count() == parsed


def test_load_access_logs_unique_ids(spark, sf001, tmp_dir):
    out = weblogs.run_load_access_logs(spark, sf001, target=f"{tmp_dir}/t", partitions=3)
    parsed = weblogs.parsed_lines(read_table(spark, sf001, "access_log")).count()
    assert out.count() == parsed == out.select("id").distinct().count()
    again = weblogs.run_load_access_logs(spark, sf001, target=f"{tmp_dir}/t")
    assert again.count() == 2 * parsed
    corr = weblogs.traffic_correlation_of_table(out).collect()[0]
    direct = weblogs.host_traffic_correlation(read_table(spark, sf001, "access_log")).collect()[0]
    assert corr["n"] == direct["n"] and abs(corr["r"] - direct["r"]) < 1e-9


def test_clean_comments_keeps_every_row(spark, odd_dir, tmp_dir):
    valid = comments.run_clean_comments(spark, odd_dir, output=tmp_dir)
    quarantined = spark.read.parquet(f"{tmp_dir}/comments/outcome=quarantined")
    assert valid.count() + quarantined.count() == read_table(spark, odd_dir, "comments").count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_pagecount_files_round_trip(spark, tmp_dir):
    folder = f"{tmp_dir}/pagecounts"
    os.makedirs(folder)
    with open(f"{folder}/pagecounts-20160801-120000", "w", encoding="utf-8") as fh:
        fh.write('en Plain 3 100\nen "Quoted_title 4 200\nen Too many fields 1\nfr Café 2 30\nen Bad x 5\n')
    got = _rows(pageviews.pagecount_hours(files.read_pagecounts(spark, folder)))
    assert got == [
        ("20160801-12", "en", '"Quoted_title', 4, 200),
        ("20160801-12", "en", "Plain", 3, 100),
        ("20160801-12", "fr", "Café", 2, 30),
    ]


def test_pagecount_line_layout(spark, tmp_dir):
    folder = f"{tmp_dir}/with_time"
    os.makedirs(folder)
    with open(f"{folder}/part-0", "w", encoding="utf-8") as fh:
        fh.write("20160801-120000 en Page_a 1 10\n20160801-120000 en Page_b 10 10\n20160801-130000 en Main_Page 9 9\nbad\n")
    got = _rows(pageviews.hourly_top_page(files.read_pagecounts(spark, folder, layout="line")))
    assert got == [("20160801-12", 10, "Page_b")]


def test_weather_csv_round_trip_and_pushdown(spark, sf001, tmp_dir):
    obs = read_table(spark, sf001, "weather_obs")
    files.write_csv(obs, f"{tmp_dir}/obs")
    back = files.read_delimited(spark, f"{tmp_dir}/obs", WEATHER_SCHEMA)
    assert _rows(weather.weather_etl(back)) == _rows(weather.weather_etl(obs))
    filtered = files.read_filtered(
        spark, f"{tmp_dir}/obs", WEATHER_SCHEMA, F.col("qflag").isNull() & (F.col("observation") == "TMAX"),
        ["station", "date", "value"],
    )
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: [") :].split("]")[0]
    assert "IsNull(qflag)" in pushed and "EqualTo(observation,TMAX)" in pushed


def test_comment_json_round_trip(spark, odd_dir, tmp_dir):
    table = read_table(spark, odd_dir, "comments")
    files.write_json(table, f"{tmp_dir}/json", compression="gzip")
    back = files.read_json_lines(spark, f"{tmp_dir}/json", COMMENT_SCHEMA)
    assert back.count() == table.count()
    assert _rows(comments.community_averages(back)) == _rows(comments.community_averages(table))


def test_routed_folders(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/split"
    comments.run_split_comments(spark, sf001, output=out).count()
    assert sorted(d for d in os.listdir(out) if "=" in d) == ["polarity=negative", "polarity=positive"]
    with pytest.raises(Exception):
        comments.run_split_comments(spark, sf001, output=out)


def test_star_schema_load_is_repeatable(spark, sf001):
    first = {r[0]: r[1] for r in warehouse.run_load_star_schema(spark, sf001, database="corvid_test_star").collect()}
    second = {r[0]: r[1] for r in warehouse.run_load_star_schema(spark, sf001, database="corvid_test_star").collect()}
    assert first == second
    assert first["purchases"] == read_table(spark, sf001, "purchases").count()
    tags = spark.table("corvid_test_star.amenities").selectExpr("try_variant_get(tags, '$.cuisine', 'string') AS c")
    assert tags.where("c IS NOT NULL").count() > 0
    spark.sql("DROP DATABASE corvid_test_star CASCADE")


def test_partitioned_purchases_prune_and_teardown(spark, sf001, tmp_dir):
    purchases = read_table(spark, sf001, "purchases")
    counts = warehouse.register_purchase_partitions(spark, purchases, f"{tmp_dir}/p", "corvid_test_purchases")
    assert counts.agg(F.sum("purchases")).first()[0] == purchases.count()
    daily = warehouse.daily_spend(spark.table("corvid_test_purchases"))
    plan = warehouse.first_days(spark.table("corvid_test_purchases"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pdate" in plan and "month(pdate" in plan
    assert _rows(daily) == _rows(warehouse.daily_spend(purchases))
    done = warehouse.drop_star_schema(spark, "corvid_no_such_db", external=[("corvid_test_purchases", f"{tmp_dir}/p")])
    rows = {(r["object_name"], r["kind"]): (r["existed"], r["exists_after"]) for r in done.collect()}
    assert rows[("corvid_test_purchases", "table")] == (True, False)
    assert rows[(f"{tmp_dir}/p", "files")] == (True, True)


def test_only_new_days_are_added(spark, tmp_dir):
    purchases = spark.range(300).selectExpr(
        "concat('p', id) AS purchid", "'c' AS custid", "'m' AS pmid", "'a' AS amenid",
        "if(id % 10 = 9, null, date_add(date'2024-01-01', int(id % 10))) AS pdate", "decimal(id) AS amount",
    )
    path, table = f"{tmp_dir}/days", "corvid_test_days"
    warehouse.register_purchase_partitions(spark, purchases.where("pdate < '2024-01-04'"), path, table)
    before = {file: os.stat(file).st_mtime_ns for file in glob.glob(f"{path}/pdate=*/*.parquet")}
    assert warehouse.add_purchase_days(spark, purchases.where("pdate < '2024-01-05'"), path, table) == ["2024-01-04"]
    after = set(glob.glob(f"{path}/pdate=*/*.parquet"))
    assert {file: os.stat(file).st_mtime_ns for file in before} == before
    assert all("pdate=2024-01-04" in file for file in after - before.keys())
    assert spark.table(table).count() == 120
    assert len(warehouse.add_purchase_days(spark, purchases, path, table)) == 6
    assert warehouse.add_purchase_days(spark, purchases, path, table) == []
    assert spark.table(table).count() == 300 and spark.table(table).where("pdate IS NULL").count() == 30
    spark.sql(f"DROP TABLE {table}")


def test_updates_are_compacted(spark, tmp_dir):
    base, schema = f"{tmp_dir}/updates", "key string, value long"
    write = batch_folder_writer(base, keys=["key"], compact_every=5)
    expected = {}

    def batch(number):
        changed = {f"k{number % 7}": number, "always": number, None: -number}
        expected.update(changed)
        write(spark.createDataFrame(list(changed.items()), schema), number)

    for number in range(23):
        batch(number)
        assert len(current_folders(spark, base)) <= 5
    assert dict(map(tuple, latest_rows(spark, base, schema, ["key"]).collect())) == expected
    # A stop within the compaction after batch 24: the part of it that was written does not count.
    batch(23)
    batch(24)
    os.remove(f"{base}/compacted/batch=24/_SUCCESS")
    assert dict(map(tuple, latest_rows(spark, base, schema, ["key"]).collect())) == expected
    for number in (24, 25):  # after the restart the last batch comes again
        batch(number)
    assert dict(map(tuple, latest_rows(spark, base, schema, ["key"]).collect())) == expected
    assert [number for number, _ in current_folders(spark, base)] == [24, 25]


def test_teardown_job(spark, sf001):
    rows = warehouse.run_drop_star_schema(spark, sf001, database="corvid_test_teardown").collect()
    assert all(not r["exists_after"] for r in rows if r["kind"] != "files")
    assert all(r["exists_after"] for r in rows if r["kind"] == "files")


def test_approx_median_rank(spark, sf001):
    t = {n: read_table(spark, sf001, n) for n in ("customers", "purchases", "paymentmethods")}
    approx = warehouse.approx_median_by_payment_type(t["customers"], t["purchases"], t["paymentmethods"]).collect()
    counted = warehouse.counted_by_province(t["customers"], t["purchases"], t["paymentmethods"])
    for row in approx:
        group = counted.where(F.col("mtype") == row["mtype"]).select(F.col("amount").cast("double").alias("a"))
        n = group.count()
        assert n == row["n"]
        below = group.where(F.col("a") < row["median"]).count()
        at_most = group.where(F.col("a") <= row["median"]).count()
        middle = (n + 1) / 2
        assert at_most > 0 and below < at_most
        assert below - 0.01 * n <= middle <= at_most + 0.01 * n


@pytest.mark.parametrize(
    "job",
    [
        comments.run_relative_scores,
        pageviews.run_hourly_top_pages,
        weather.run_widest_daily_range,
        warehouse.run_spend_by_locality,
        weblogs.run_log_summary,
    ],
)
def test_plans_stay_in_the_jvm(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = comments.community_averages(read_table(spark, sf001, "comments", ["subreddit", "score"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<subreddit:string,score:bigint>" in plan


def test_relative_scores_come_back_sorted(spark, odd_dir):
    scores = [r["relative_score"] for r in comments.run_relative_scores(spark, odd_dir).collect()]
    assert scores == sorted(scores, reverse=True)


def test_same_result_on_one_partition_and_many(spark, odd_dir):
    from corvid.plans import text

    obs = read_table(spark, odd_dir, "weather_obs")
    views = read_table(spark, odd_dir, "pagecounts")
    purchases = read_table(spark, odd_dir, "purchases")
    docs = read_table(spark, odd_dir, "documents", ["text"])
    for job, table in [
        (weather.widest_daily_range, obs),
        (weather.days_to_rain_total, obs),
        (pageviews.hourly_top_pages_list, views),
        (warehouse.overall_spend, purchases),
        (text.word_count, docs),
    ]:
        one = job(table.coalesce(1)).collect()
        many = job(table.repartition(7)).collect()
        assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr), job.__name__
