"""Repair of chat conversations whose turns were lost, emptied, cut off, repeated or given
to the wrong speaker.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn.  Each turn is kept, given to the other speaker or deleted, and empty turns may be
inserted.  The cheapest list of edits is found by depth-first branch and bound: an
explicit stack of started lists, a lower bound for what the turns ahead cost at least, the
best complete list so far, and a table of the best way to each point of the conversation.
A started list is dropped when it cannot beat the best list, or when its point was reached
at less cost.  The search ends when the stack is empty, so the list is proved to be
cheapest.

Turns that have to go (blank ones and repeats) cost the same wherever they stand, so they are
set aside before the search.  A conversation of up to ``LONG`` turns is one search.  Longer
ones are sorted over all tasks and cut into pieces; each piece is searched for every
speaker it may follow and end with, and the pieces' costs, a few numbers each, are
joined up per conversation.  That gives the same edits as one search would.  Exact copies of
a turn are counted, not moved, so no task holds a whole conversation, with one exception:
its digest is taken from the text of all its turns in order, as a stream.

Turns are ordered by number, role and text, nulls first.  A null role or text counts as
empty, a null conversation id is an id like others, and further columns are ignored.  An
empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.components import stored

#: Turns of the longest conversation that one search repairs, and of a piece of a longer one.
LONG = 250
PIECE = 64

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# What the repaired conversation ends with so far.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
_SPEAKER = {USER: "user", ASSISTANT: "assistant"}
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns to insert at the end, by what the conversation ends with.
_MISSING = (0, 2, 1, 0)
_LEGAL = {"su", "ua", "au"}
_SPACE = " \t\n\v\f\r"


def cost_bounds(code: str) -> list[int]:
    """What the turns from each place on cost at least.

    Counted are turns that cannot stay as they are, and neighbours without fault that
    cannot stay side by side, each turn in one pair at most.
    """
    bounds = [0] * (len(code) + 2)
    for i in range(len(code) - 1, -1, -1):
        alone = DELETE if code[i].isupper() else RELABEL if code[i] == "x" else 0
        bounds[i] = alone + bounds[i + 1]
        pair = code[i : i + 2]
        if len(pair) == 2 and pair not in _LEGAL and pair.islower() and "x" not in pair:
            bounds[i] = max(bounds[i], min(RELABEL, DELETE, INSERT) + bounds[i + 2])
    return bounds


def _first_cost(code: str, state: int, end: int | None) -> int:
    """The cost of keeping every turn, relabelled where needed: something to beat."""
    cost = 0
    for letter in code:
        kept = _KEPT.get((state, letter.lower()))
        cost += CUT_OFF * letter.isupper() + (RELABEL if kept is None else 0)
        state = _NEXT[state] if kept is None else kept
    return cost + INSERT * (_MISSING[state] if end is None else len(STATES))


@lru_cache(maxsize=20_000)
def cheapest_edits(code: str, start: int = NOTHING, end: int | None = None) -> tuple[int, str] | None:
    """Cost and edits (``K`` keep, ``R`` relabel, ``D`` delete, ``I`` insert), the first by
    ASCII order among the cheapest.

    ``code`` has one letter per turn: ``s``, ``u``, ``a`` by its role, ``x`` for another role,
    upper case if the text is cut off.  Without ``end`` the conversation is complete
    afterwards.  Otherwise it ends in that state; the result is None if it cannot, or only
    at a cost that no cheapest list of a longer conversation has.
    """
    bounds = cost_bounds(code)
    reached: dict[tuple[int, int], int] = {}
    most, best = _first_cost(code, start, end), None
    stack = [(0, "", 0, start)]
    while stack:
        cost, edits, i, state = stack.pop()
        if cost + bounds[i] > most or cost >= reached.get((i, state), most + 1):
            continue
        reached[i, state] = cost
        if i == len(code):
            missing = _MISSING[state] if end is None else 0
            if end in (None, state) and (best is None or cost + INSERT * missing < best[0]):
                best = cost + INSERT * missing, edits + "I" * missing
                most = best[0]
            continue
        letter, extra = code[i].lower(), CUT_OFF if code[i].isupper() else 0
        # Taken from the stack in ASCII order, so the first of equal lists is the one to keep.
        stack.append((cost + RELABEL + extra, edits + "R", i + 1, _NEXT[state]))
        if (state, letter) in _KEPT:
            stack.append((cost + extra, edits + "K", i + 1, _KEPT[state, letter]))
        stack.append((cost + INSERT, edits + "I", i, _NEXT[state]))
        stack.append((cost + DELETE, edits + "D", i + 1, state))
    return best


@dataclass
class Examined:
    """Turns in order, with those that have to go set aside.  ``gone`` counts them before the
    first of the ``turns`` and after each."""

    turns: list[tuple[str, str]]
    code: str
    gone: list[int]
    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0


def examine(rows: Iterable[tuple[str, str, int, bool]]) -> Examined:
    """Look for faults in turns given as role, text, number of copies, and whether
    the same turn came before."""
    found, code, before = Examined([], "", [0]), [], None
    for role, text, copies, again in rows:
        last = text.rstrip(_SPACE)[-1:]
        if not last:
            found.blank += copies
        else:
            found.duplicate += copies - (not again)
            if not again:
                letter = role[0] if role[:1] in ("s", "u", "a") else "x"
                cut_off = last not in ".!?"
                found.truncated += cut_off
                found.turns.append((role, text))
                code.append(letter.upper() if cut_off else letter)
                found.gone.append(-1)
        found.gone[-1] += copies
        found.illegal += copies - 1 + (before is not None and before + role[:1] not in _LEGAL)
        before = role[:1]
    found.code = "".join(code)
    return found


def apply_edits(turns: list[tuple[str, str]], gone: list[int], edits: str, state: int = NOTHING) -> tuple[str, list[tuple[str, str]]]:
    """The edits of all turns, those set aside included, and the repaired turns."""
    audit, repaired, i = ["D" * gone[0]], [], 0
    for edit in edits:
        audit.append(edit)
        if edit == "K":
            state = _KEPT[state, turns[i][0][0]]
            repaired.append(turns[i])
        elif edit != "D":
            state = _NEXT[state]
            repaired.append((_SPEAKER[state], turns[i][1] if edit == "R" else ""))
        if edit != "I":
            i += 1
            audit.append("D" * gone[i])
    return "".join(audit), repaired


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 500) -> Iterator[tuple]:
    for batch in batches:
        for first in range(0, batch.num_rows, at_once):
            yield from zip(*(column.slice(first, at_once).to_pylist() for column in batch.columns))


def _first_seen(rows: Iterable[tuple]) -> Iterator[tuple[str, str, int, bool]]:
    seen = set()
    for _, _, role, text in rows:
        yield role, text, 1, (role, text) in seen
        seen.add((role, text))


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_FAULTS = ["blank", "duplicate", "truncated", "illegal"]
_FAULTS_DDL = "blank long, duplicate long, truncated long, illegal long"
_TURNS_DDL = "turns array<struct<role: string, text: string>>"


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 200) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


def _as_turns(turns: list[tuple[str, str]]) -> list[dict]:
    return [{"role": role, "text": text} for role, text in turns]


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations that lie whole and in order within a partition."""

    def repaired() -> Iterator[dict]:
        for _, group in groupby(_rows(batches), itemgetter(0)):
            rows = list(group)
            found = examine(_first_seen(rows))
            cost, edits = cheapest_edits(found.code)
            audit, turns = apply_edits(found.turns, found.gone, edits)
            numbers = {row[1] for row in rows if row[1] is not None}
            gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
            faults = {name: getattr(found, name) for name in _FAULTS}
            yield {"id": rows[0][0], "gaps": gaps, **faults, "cost": cost + DELETE * sum(found.gone), "audit": audit, "turns": _as_turns(turns)}

    numbers = [(name, pa.int64()) for name in ("id", "gaps", *_FAULTS, "cost")]
    return _batches(repaired(), pa.schema([*numbers, ("audit", pa.string()), ("turns", _TURNS)]))


def _examine_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[dict]:
        for (key, piece), group in groupby(_rows(batches), itemgetter(0, 1)):
            rows = [row[2:] for row in group]
            found = examine(rows)
            faults = {name: getattr(found, name) for name in _FAULTS}
            ends = {"first": rows[0][0][:1], "last": rows[-1][0][:1]}
            yield {"id": key, "piece": piece, **faults, **ends, "code": found.code, "gone": found.gone, "turns": _as_turns(found.turns)}

    numbers = [(name, pa.int64()) for name in ("id", "piece", *_FAULTS)]
    texts = [(name, pa.string()) for name in ("first", "last", "code")]
    return _batches(pieces(), pa.schema([*numbers, *texts, ("gone", pa.list_(pa.int64())), ("turns", _TURNS)]), 4)


def _weigh_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost of each piece from every state to every state, and the place of its edits among
    those from the same state in ASCII order.  Null: it cannot be done."""
    for batch in batches:
        costs, ranks = [], []
        for code in batch.column("code").to_pylist():
            found = [[cheapest_edits(code, start, end) for end in STATES] for start in STATES]
            order = [sorted(way[1] for way in ways if way) for ways in found]
            costs.append([way and way[0] for ways in found for way in ways])
            ranks.append([way and order[start].index(way[1]) for start, ways in enumerate(found) for way in ways])
        numbers = pa.list_(pa.int64())
        yield batch.drop_columns("code").append_column("costs", pa.array(costs, numbers)).append_column("ranks", pa.array(ranks, numbers))


def _join_pieces(table: pa.Table) -> pa.Table:
    """The states between the pieces of one conversation, found from its end backwards, with
    its cost and illegal neighbours at the pieces' borders in the first row.

    Edits of one piece from one state are never the beginning of others, as they end with
    the same turn.  So the first piece whose edits differ decides the ASCII order.
    """
    pieces = table.sort_by("piece").to_pylist()
    ahead = [INSERT * missing for missing in _MISSING]
    choices = []
    for piece in reversed(pieces):
        ways = [
            min((piece["costs"][4 * start + end] + ahead[end], piece["ranks"][4 * start + end], end) for end in STATES if piece["costs"][4 * start + end] is not None)
            for start in STATES
        ]
        ahead = [way[0] for way in ways]
        choices.append([way[2] for way in ways])
    state, rows = NOTHING, []
    for piece, choice in zip(pieces, reversed(choices)):
        rows.append({"id": piece["id"], "piece": piece["piece"], "start": state, "end": choice[state], "final": False, "total": 0, "borders": 0})
        state = choice[state]
    rows[-1]["final"] = True
    rows[0]["total"] = ahead[NOTHING]
    rows[0]["borders"] = sum(one["last"] + other["first"] not in _LEGAL for one, other in zip(pieces, pieces[1:]))
    numbers = [(name, pa.int64()) for name in ("id", "piece", "start", "end", "total", "borders")]
    return pa.Table.from_pylist(rows, pa.schema([*numbers, ("final", pa.bool_())]))


def _repair_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired() -> Iterator[dict]:
        for key, piece, start, end, final, code, gone, turns in _rows(batches, 4):
            edits = cheapest_edits(code, start, end)[1] + "I" * (_MISSING[end] if final else 0)
            audit, turns = apply_edits([(turn["role"], turn["text"]) for turn in turns], gone, edits, start)
            yield {"id": key, "piece": piece, "audit": audit, "turns": _as_turns(turns)}

    return _batches(repaired(), pa.schema([("id", pa.int64()), ("piece", pa.int64()), ("audit", pa.string()), ("turns", _TURNS)]), 4)


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and digest of each conversation from its pieces in order."""

    def conversations() -> Iterator[dict]:
        for key, group in groupby(_rows(batches, 4), itemgetter(0)):
            digest, audit, joint = hashlib.sha256(), [], ""
            for _, _, edits, turns in group:
                audit.append(edits)
                for turn in turns:
                    digest.update(f"{joint}{turn['role']}:{turn['text']}".encode())
                    joint = "\n"
            yield {"id": key, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    return _batches(conversations(), pa.schema([("id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]), 1)


@dataclass
class Repairs:
    """``report``: one row per conversation with ``conv_id``, ``gaps`` (turn numbers missing
    between the first and the last), ``blank``, ``duplicate``, ``truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles cannot follow each other),
    ``cost``, ``audit`` (the edits) and ``repaired_sha256`` (of the repaired turns as
    ``role:text`` lines).  ``turns``: the repaired ``turns`` as ``conv_id``, ``piece``
    and an array in order; all but long conversations are one piece."""

    report: DataFrame
    turns: DataFrame


_REPORT = ["gaps", *_FAULTS, "cost", "audit", "repaired_sha256"]


def _repair_long(rows: DataFrame, piece_turns: int) -> Repairs:
    order = ["id", "turn", "role", "text"]
    counted = rows.groupBy(*order).agg(F.count("*").alias("copies"))
    ordered = counted.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ordered = stored(ordered, "long-conversations").withColumn("same", F.md5("text"))
    repeats = ordered.groupBy("id", "role", "same").agg(F.min("at").alias("first_at"), F.count("*").alias("n")).where("n > 1")
    keys = [F.col(f"o.{name}").eqNullSafe(F.col(f"r.{name}")) for name in ("id", "role", "same")]
    marked = ordered.alias("o").join(repeats.alias("r"), keys, "left").select(
        "o.id", F.expr(f"at div {piece_turns}").alias("piece"), "o.role", "text", "copies", F.coalesce(F.expr("at > first_at"), F.lit(False)).alias("again"), "at"
    )
    by_piece = marked.repartition("id", "piece").sortWithinPartitions("id", "piece", "at").drop("at")
    columns = f"id long, piece long, {_FAULTS_DDL}, first string, last string, code string, gone array<long>, {_TURNS_DDL}"
    pieces = stored(by_piece.mapInArrow(_examine_pieces, columns), "conversation-pieces")

    slim = pieces.select("id", "piece", "first", "last", "code")
    weighed = slim.mapInArrow(_weigh_pieces, "id long, piece long, first string, last string, costs array<long>, ranks array<long>")
    states = weighed.groupBy("id").applyInArrow(_join_pieces, "id long, piece long, start long, end long, total long, borders long, final boolean")
    states = stored(states, "conversation-states")
    same_piece = F.col("p.id").eqNullSafe(F.col("s.id")) & (F.col("p.piece") == F.col("s.piece"))
    chosen = pieces.alias("p").join(states.alias("s"), same_piece).select("p.id", "p.piece", "start", "end", "final", "code", "gone", "turns")
    repaired = stored(chosen.mapInArrow(_repair_pieces, f"id long, piece long, audit string, {_TURNS_DDL}"), "repaired-pieces")

    in_order = repaired.repartition("id").sortWithinPartitions("id", "piece")
    digests = in_order.mapInArrow(_digest_pieces, "id long, audit string, repaired_sha256 string")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    parts = [
        ordered.groupBy("id").agg(gaps.alias("gaps")),
        pieces.groupBy("id").agg(*[F.sum(name).alias(name) for name in _FAULTS], F.sum(F.expr("aggregate(gone, 0L, (a, b) -> a + b)")).alias("gone")),
        states.groupBy("id").agg(F.sum("total").alias("total"), F.sum("borders").alias("borders")),
    ]
    report = digests
    for part in parts:
        report = report.join(part.withColumnRenamed("id", "other"), F.col("id").eqNullSafe(F.col("other"))).drop("other")
    report = report.withColumn("illegal", F.col("illegal") + F.col("borders")).withColumn("cost", F.col("total") + DELETE * F.col("gone"))
    return Repairs(report.select("id", *_REPORT), repaired.select("id", "piece", "turns"))


def repair_conversations(conversations: DataFrame, long: int = LONG, piece_turns: int = PIECE) -> Repairs:
    """Repair ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``), each at the least
    cost: 1 for another speaker, 2 for a deleted turn, 5 for an inserted one, and 5 for a turn
    that is cut off and stays."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("id"), F.col("turn").cast("long").alias("turn"), role, text)
    lengthy = stored(rows.groupBy("id").count().where(F.col("count") > long).select(F.col("id").alias("long_id")), "long-conversation-ids")
    is_long = F.col("id").eqNullSafe(F.col("long_id"))
    others = rows.join(lengthy, is_long, "anti").repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    whole = others.mapInArrow(_whole, f"id long, gaps long, {_FAULTS_DDL}, cost long, audit string, {_TURNS_DDL}")
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])), "\n")
    report = whole.withColumn("repaired_sha256", F.sha2(lines, 256)).select("id", *_REPORT)
    turns = whole.select("id", F.lit(0).cast("long").alias("piece"), "turns")
    if not lengthy.isEmpty():
        in_pieces = _repair_long(rows.join(lengthy, is_long, "semi"), piece_turns)
        report, turns = report.unionAll(in_pieces.report), turns.unionAll(in_pieces.turns)
    return Repairs(report.withColumnRenamed("id", "conv_id"), turns.withColumnRenamed("id", "conv_id"))
