"""Jobs that start from raw files, and the round trip of delimited files, on rows made up
for the tests."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import functions as F

from corvid.functions.fields import json_string_field
from corvid.plans.pageviews import trending_pages
from corvid.plans.weather import heat_waves
from corvid.sources.files import pagecount_days, read_delimited, read_pagecounts, write_csv
from corvid.sources.tables import WEATHER_SCHEMA


def write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("".join(f"{line}\n" for line in lines))


def test_delimited_files_keep_every_value(spark, tmp_dir):
    odd = [None, "", " ", "a,b", 'say "so"', 'ends with \\', '\\"', "l1\nl2", "l1\r\nl2", "é\t🙂", '"', "\\"]
    rows = [(n, text, odd[-n - 1]) for n, text in enumerate(odd)]
    table = spark.createDataFrame(rows, "n int, one string, two string")
    write_csv(table.repartition(3), f"{tmp_dir}/csv")
    back = read_delimited(spark, f"{tmp_dir}/csv", table.schema, multi_line=True)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_trending_pages(spark, tmp_dir):
    hours = f"{tmp_dir}/hours"
    write(hours, "pagecounts-20240301-000000", ["en A 5 1", "en A 5 1", "en B 9 1", "fr C 50 1", "en D 1 x", "en E F 9 1", "junk"])
    write(hours, "pagecounts-20240302-000000", ["en A 20 1", "en B 3 1", 'en "Q 4 1', "en Main_Page 99 1", "en Special:X 99 1", "en special:X 4 1"])
    write(hours, "pagecounts-20240302-130000", ["en B 6 1", "en Z - 5"])
    write(hours, "pagecounts-20240304-000000", ["en A 900 1"])
    write(hours, "pagecounts-20240305-000000", ["nothing to read"])
    write(hours, "pagecounts-20240306-000000", ["en A 7 1"])
    write(hours, "projectviews-20240303-000000", ["en A 900 1"])
    found = trending_pages(read_pagecounts(spark, hours), pagecount_days(spark, hours), n=2)
    second, sixth = date(2024, 3, 2), date(2024, 3, 6)
    assert {tuple(row) for row in found.collect()} == {(second, 1, "A", 20, 10), (second, 2, '"Q', 4, 4), (sixth, 1, "A", 7, 7)}


def test_heat_waves(spark, tmp_dir):
    def day(text, value, station="S", kind="TMAX", flag=None):
        return station, text, kind, value, None, flag, "x,\ny", None

    run = [day(f"202302{n}", 300 + n) for n in (26, 27, 28)] + [day("20230301", 300), day("20230303", 400), day("20230304", 400)]
    other = [day("20230229", 400), day("2023-03-02", 400), day("20230302", 400, flag="G"), day("20230302", 400, kind="TMIN"), day("20230302", 299)]
    cool = [day(f"2023040{n}", 299, "T") for n in range(1, 6)] + [day(f"2023040{n}", 301, None) for n in range(1, 6)]
    rows = spark.createDataFrame(run * 2 + other + cool, WEATHER_SCHEMA)
    write_csv(rows, f"{tmp_dir}/csv")
    found = heat_waves(read_delimited(spark, f"{tmp_dir}/csv", WEATHER_SCHEMA, multi_line=True))
    assert [tuple(row) for row in found.collect()] == [("S", date(2023, 2, 26), date(2023, 3, 1), 4, 32.8)]


def test_tags_must_be_one_whole_value(spark):
    good = {'{"cuisine":"sushi"}': "sushi", ' {"cuisine": "a\\u00ef"} ': "aï", '{"cuisine": 5}': None, "{}": None, "[]": None, "null": None}
    bad = ['{"cuisine":"sushi"}] junk', '{"cuisine":"sushi"} junk', '{"cuisine":"sushi"}, 1', '{"cuisine":"sushi"}]', '{"cuisine":"sushi"', "", None, "]"]
    rows = spark.createDataFrame([(text, tag) for text, tag in [*good.items(), *[(text, None) for text in bad]]], "text string, tag string")
    read = rows.withColumn("found", json_string_field(F.col("text"), "$.cuisine"))
    assert read.where("NOT found <=> tag").collect() == []
