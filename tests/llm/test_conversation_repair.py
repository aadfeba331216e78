"""Conversation repair against an exhaustive search.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from corvid.llm.conversation_repair import cheapest_edits, repair_conversations

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """All ways to repair ``turns`` (role, text, must go), by least cost and first edits."""
    ways = {"": (0, "", [])}  # by what the result must go on from: "", "s", "u", "a"

    def insertions(ways):
        for _ in range(3):
            for last, (cost, edits, out) in list(ways.items()):
                speaker = "assistant" if last == "u" else "user"
                found = cost + 5, edits + "I", [*out, (speaker, "")]
                if speaker[0] not in ways or found < ways[speaker[0]]:
                    ways[speaker[0]] = found
        return ways

    for role, text, must_go in turns:
        onward = {}
        for last, (cost, edits, out) in insertions(dict(ways)).items():
            speaker = "assistant" if last == "u" else "user"
            steps = [(last, 2, "D", [])]
            if not must_go:
                extra = 0 if text.rstrip(SPACE)[-1] in ".!?" else 5
                steps.append((speaker[0], 1 + extra, "R", [(speaker, text)]))
                if role[:1] == speaker[0] or (role[:1] == "s" and last == ""):
                    steps.append((role[0], extra, "K", [(role, text)]))
            for to, price, edit, more in steps:
                found = cost + price, edits + edit, out + more
                if to not in onward or found < onward[to]:
                    onward[to] = found
        ways = onward
    return min(way for last, way in insertions(dict(ways)).items() if last in ("", "a"))


def expected(rows):
    """The whole report, conversation by conversation."""
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2] or "", row[3] or "")
    for key, group in groupby(sorted(rows, key=order), lambda row: row[0]):
        group = [(row[1], row[2] or "", row[3] or "") for row in group]
        blank = duplicate = truncated = 0
        seen, turns = set(), []
        for _, role, text in group:
            shown = text.rstrip(SPACE)
            again = (role, text) in seen
            seen.add((role, text))
            blank += not shown
            duplicate += bool(shown) and again
            truncated += bool(shown) and not again and shown[-1] not in ".!?"
            turns.append((role, text, not shown or again))
        numbers = {turn for turn, *_ in group if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(group, group[1:]))
        cost, audit, out = cheapest(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        yield (key, gaps, blank, duplicate, truncated, illegal, cost, audit, digest), out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "Why?", "well", "", " \t", None, "and so on. \n", "é🙂.", "Fine.", "x" * 50_000 + "."]
    made = [(n % 40 if n % 41 else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for n in range(500)]
    made += [(100, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(30)]
    return made + [(101, 1, "user", "The same again.")] * 40 + [(102, 2**40, "user", "Far off."), (102, 0, "system", "Be kind.")]


def test_against_all_ways(spark, rows):
    convs = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, id string").repartition(5)
    repairs = repair_conversations(convs)
    wanted = list(expected(rows))
    assert {tuple(row) for row in repairs.report.collect()} == {report for report, _ in wanted}
    turns = {row.conv_id: [(turn.role, turn.text) for turn in row.turns] for row in repairs.turns.collect()}
    assert turns == {report[0]: out for report, out in wanted}


def test_long_conversations_in_pieces(spark, rows):
    convs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    repairs = repair_conversations(convs, long=6, piece_turns=3)
    wanted = list(expected(rows))
    assert {tuple(row) for row in repairs.report.collect()} == {report for report, _ in wanted}
    turns = {}
    for row in repairs.turns.orderBy(F.col("conv_id").asc_nulls_first(), "piece").collect():
        turns.setdefault(row.conv_id, []).extend((turn.role, turn.text) for turn in row.turns)
    assert turns == {report[0]: out for report, out in wanted}


def test_edits():
    assert cheapest_edits("") == (0, "")
    assert cheapest_edits("suaua") == (0, "KKKKK")
    assert cheapest_edits("uu") == (1, "KR")
    assert cheapest_edits("s") == (2, "D")
    assert cheapest_edits("uA") == (4, "DD")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_conversations(none).report.collect() == []
