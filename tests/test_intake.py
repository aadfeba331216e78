"""Page importance, raw dumps and message intake on small rows made up for the tests."""

from __future__ import annotations

import json

import numpy as np

from corvid.operators.graph import page_importance
from corvid.plans.comments import load_comment_dump
from corvid.sources.tables import POINT_MESSAGE_SCHEMA
from corvid.streaming.points import read_message_stream, start_message_intake, taken_messages


def test_page_importance_solves_its_equation(spark, tmp_dir):
    links = {1: [2, 3], 2: [1], 3: [3, 1], 4: [1, 5], 6: []}
    lines = [f"{node}: {' '.join(map(str, ends))}" for node, ends in links.items()]
    table = spark.createDataFrame([(line,) for line in [*lines, lines[0], "junk", ""]], "line string")
    got = {row["node"]: row["rank"] for row in page_importance(spark, table, tmp_dir).collect()}
    matrix = np.full((6, 6), 1 / 6)
    for node, ends in links.items():
        if ends:
            matrix[:, node - 1] = [(end + 1 in ends) / len(ends) for end in range(6)]
    expected = np.linalg.solve(np.eye(6) - 0.85 * matrix, np.full(6, 0.15 / 6))
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    np.testing.assert_allclose([got[node] for node in sorted(got)], expected, rtol=0.01)


def test_settled_pages_hand_nothing_on(spark, tmp_dir):
    # A ring settles at once; two pages that name each other and a third take many rounds.
    lines = [f"{i}: {(i + 1) % 50}" for i in range(50)] + ["100: 101 102", "101: 100", "102: 102"]
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    ranks = {row["node"]: row["rank"] for row in page_importance(spark, table, tmp_dir).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9
    np.testing.assert_allclose([ranks[node] for node in range(50)], 1 / 53, rtol=0.01)
    waiting = spark.read.parquet(f"{tmp_dir}/round=5").where("abs(waiting) > 0.001 * score")
    assert {row["node"] for row in waiting.collect()} <= {100, 101, 102}


def test_page_importance_without_pages(spark, tmp_dir):
    assert page_importance(spark, spark.createDataFrame([], "line string"), tmp_dir).count() == 0


def test_comment_dump_by_field_name(spark, tmp_dir):
    text = ' A "quoted"\n\tline, é   } ] '
    good = [
        json.dumps({"body": text, "score": "5", "id": "a"}),
        json.dumps({"id": "b", "score": -2, "other": {"id": "x"}}),
        "{}",
    ]
    bad = [good[0][:-1], "", "junk", "5", "[]", good[1] + " junk", good[1] + "]", good[1] + good[1], f"{good[1]},{good[1]}", '{"score": "many"}']
    lines = spark.createDataFrame([(line,) for line in good + bad], "value string")
    rows, unreadable = load_comment_dump(lines, f"{tmp_dir}/dump")
    got = {(row["id"], row["score"], row["body"]) for row in rows.collect()}
    assert got == {("a", 5, text), ("b", -2, None), (None, None, None)}
    assert rows.select("score").count() == 3
    assert sorted(row["value"] for row in unreadable.collect()) == sorted(bad)


def test_message_intake_survives_a_restart(spark, tmp_dir):
    values = [b"1 2", b" -1.5\t3 ", b"1 2", b"", b"1", b"1 2 3", b"1e3 2", b"\xff 1", None]
    for start in (0, 100):
        rows = [(start + i, 0, None, value) for i, value in enumerate(values)]
        spark.createDataFrame(rows, POINT_MESSAGE_SCHEMA).write.mode("append").parquet(f"{tmp_dir}/in")
        stream = read_message_stream(spark, "parquet", POINT_MESSAGE_SCHEMA, path=f"{tmp_dir}/in", maxFilesPerTrigger=2)
        start_message_intake(stream, f"{tmp_dir}/table", f"{tmp_dir}/progress").awaitTermination()
    points, malformed = taken_messages(spark, f"{tmp_dir}/table")
    found = sorted((row["offset"], row["x"], row["y"]) for row in points.collect())
    assert found == [(s + i, x, y) for s in (0, 100) for i, x, y in [(0, 1.0, 2.0), (1, -1.5, 3.0), (2, 1.0, 2.0)]]
    left = sorted((row["offset"], row["value"] and bytes(row["value"])) for row in malformed.collect())
    assert left == [(s + i, values[i] and bytes(values[i])) for s in (0, 100) for i in range(3, 9)]
