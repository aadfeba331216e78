"""Link graphs: adjacency-line parsing, breadth-first search, degrees.

The search is a loop of DataFrame rounds.  Each round joins the current
frontier to the edge table, keeps the smallest parent per reached node,
drops nodes already known and writes all known paths to the round's own
folder.  The next round reads that folder back, so the plan never grows
with the number of rounds and a lost executor costs at most one round.

Edges are stored in buckets by source node, so no round moves them.  A node's edges stay
together, which is safe as one line of the input holds them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = r"[ \t\n\r\f\u000B]"
# "node: n1 n2 ...": digits, optional white space, a colon, then ids separated
# by white space.  Possessive quantifiers keep junk lines linear-time.
ADJACENCY_PATTERN = (
    rf"^{_WS}*+([0-9]++){_WS}*+:({_WS}*+[0-9]++(?:{_WS}++[0-9]++)*+)?{_WS}*+\z"
)

DISTANCE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("parent", T.LongType()),
        T.StructField("distance", T.IntegerType()),
    ]
)


def parse_adjacency(lines: DataFrame, line: str = "line") -> DataFrame:
    """``node, neighbours`` (array<bigint>, possibly empty) of each valid line;
    other lines are dropped."""
    head = F.regexp_extract(F.col(line), ADJACENCY_PATTERN, 1)
    rest = F.regexp_extract(F.col(line), ADJACENCY_PATTERN, 2)
    parsed = lines.select(head.alias("_head"), rest.alias("_rest")).where(F.col("_head") != "")
    ids = F.filter(F.split(F.trim(F.col("_rest")), f"{_WS}+"), lambda s: s != "")
    return parsed.select(
        F.col("_head").try_cast("long").alias("node"),
        F.transform(ids, lambda s: s.try_cast("long")).alias("neighbours"),
    ).where(F.col("node").isNotNull())


def link_edges(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct directed edges ``src, dst``; self links are edges."""
    adj = parse_adjacency(lines, line)
    edges = adj.select(F.col("node").alias("src"), F.explode("neighbours").alias("dst"))
    return edges.where(F.col("dst").isNotNull()).distinct()


def node_degrees(lines: DataFrame, line: str = "line") -> DataFrame:
    """``node, out_degree, in_degree`` of every node that heads a valid line
    or appears as a neighbour, counting distinct edges.

    One union of "degree events" and one grouped sum, so a hub with a huge
    in-degree is combined map-side like any other key.
    """
    edges = link_edges(lines, line)
    heads = parse_adjacency(lines, line).select(F.col("node"), F.lit(0).alias("o"), F.lit(0).alias("i"))
    outs = edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    ins = edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    events = heads.unionByName(outs).unionByName(ins)
    return events.groupBy("node").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


@contextmanager
def bucketed_edges(edges: DataFrame, path: str, keys: Sequence[str] = ("src",)) -> Iterator[DataFrame]:
    """``edges`` stored at ``path`` in one file per bucket of ``keys``.

    While in use they are an external table of the catalog, which is how Spark learns of
    the buckets; the files stay.
    """
    spark = edges.sparkSession
    name, buckets = f"edges_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_buckets = edges.repartition(buckets, *keys).write.bucketBy(buckets, *keys).sortBy(*keys)
    in_buckets.option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def next_nodes(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """``dst, parent``: the nodes one edge on from the ``frontier`` (``src``), each with its
    least predecessor there."""
    return edges.join(frontier, "src").groupBy("dst").agg(F.min("src").alias("parent"))


def handed_on(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``node, received``: what each edge hands on of the rank of its source."""
    return edges.join(ranks.select(F.col("node").alias("src"), "rank"), "src").select(
        F.col("dst").alias("node"), (F.col("weight") * F.col("rank")).alias("received")
    )


@dataclass
class SearchResult:
    """Outcome of :func:`bfs_distances`: the reached nodes and where they live."""

    distances: DataFrame
    rounds_path: str
    rounds_run: int
    target_distance: int | None


def bfs_distances(
    spark: SparkSession,
    edges: DataFrame,
    source: int,
    work_dir: str,
    max_hops: int = 6,
    target: int | None = None,
) -> SearchResult:
    """Breadth-first distances from ``source`` over at most ``max_hops`` edges.

    Returns ``node, parent, distance`` for every reached node; ``parent`` is
    the smallest id among in-neighbours one step closer, NULL for the source.
    With ``target``, the search stops after the round that reaches it, so
    only nodes at most that far are returned.

    Files under ``work_dir``: ``edges`` (the edge table, written once) and
    ``rounds/round=i`` (all known paths after round i, i from 0).  Each round
    reads the previous round's folder, so the plan never grows; per round
    there is one write and one small statistics job.
    """
    with bucketed_edges(edges.select(F.col("src").cast("long"), F.col("dst").cast("long")), f"{work_dir}/edges") as stored_edges:
        return _search(spark, stored_edges, source, work_dir, max_hops, target)


def _search(spark: SparkSession, stored_edges: DataFrame, source: int, work_dir: str, max_hops: int, target: int | None) -> SearchResult:
    rounds = f"{work_dir}/rounds"
    start_path = f"{work_dir}/start"
    spark.createDataFrame([(int(source), None, 0)], DISTANCE_SCHEMA).write.parquet(start_path)
    known = spark.read.schema(DISTANCE_SCHEMA).parquet(start_path)

    frontier_rows = 1
    rounds_run = 0
    target_distance = 0 if target is not None and int(target) == int(source) else None
    for d in range(1, max_hops + 1):
        if target_distance is not None or frontier_rows == 0:
            break
        frontier = known.where(F.col("distance") == d - 1).select(F.col("node").alias("src"))
        reached = next_nodes(stored_edges, frontier)
        # Drop nodes already known.  A left join plus a null test, not an
        # anti join: the optimizer would push an anti join below the
        # aggregate and the edge join, matching the whole edge table against
        # the known set instead of just the nodes reached this round.
        seen = known.select(F.col("node").alias("_seen"))
        new = (
            reached.join(seen, F.col("dst") == F.col("_seen"), "left")
            .where(F.col("_seen").isNull())
            .select(F.col("dst").alias("node"), "parent", F.lit(d).alias("distance"))
        )
        path = f"{rounds}/round={d - 1}"
        known.unionByName(new).write.parquet(path)
        known = spark.read.schema(DISTANCE_SCHEMA).parquet(path)
        rounds_run = d
        is_new = F.col("distance") == d
        hit = is_new & (F.col("node") == int(target)) if target is not None else F.lit(False)
        stats = known.agg(
            F.count(F.when(is_new, 1)).alias("n"), F.max(F.when(hit, 1).otherwise(0)).alias("hit")
        ).first()
        frontier_rows = stats["n"]
        if stats["hit"]:
            target_distance = d
    return SearchResult(known, rounds, rounds_run, target_distance)


def shortest_path(spark: SparkSession, result: SearchResult, target: int) -> DataFrame:
    """``step, node`` from the source (step 0) to ``target`` by following
    parents back; empty when the target was not reached."""
    schema = "step int, node bigint"
    d = result.target_distance
    if d is None:
        return spark.createDataFrame([], schema)
    known = result.distances
    walk = known.where(F.col("node") == int(target)).select("parent", F.array("node").alias("path"))
    # One row walks back, one lookup per step among the nodes of that distance.
    for step in range(d - 1, -1, -1):
        level = known.where(F.col("distance") == step).select(F.col("node").alias("_at"), F.col("parent").alias("_next"))
        walk = level.join(F.broadcast(walk), F.col("_at") == F.col("parent"))
        walk = walk.select(F.col("_next").alias("parent"), F.array_prepend("path", F.col("_at")).alias("path"))
    return walk.select(F.posexplode("path").alias("step", "node"))


def named_paths(spark: SparkSession, distances: DataFrame, titles: DataFrame, path: str, max_hops: int = 6) -> DataFrame:
    """``node, title, distance, path`` of every reached node: the names along its
    shortest path, from the source on.  A node without a title is named by its id.

    The paths of one distance extend those of the distance before, and each
    distance is written to its own folder under ``path``.
    """
    schema = "node bigint, title string, path array<string>"
    named = distances.join(titles.select("node", "title"), "node", "left")
    named = named.withColumn("_name", F.coalesce("title", F.col("node").cast("string")))
    for step in range(max_hops + 1):
        level = named.where(F.col("distance") == step)
        if step:
            before = spark.read.schema(schema).parquet(f"{path}/distance={step - 1}")
            level = level.join(before.select(F.col("node").alias("parent"), F.col("path").alias("_before")), "parent")
        else:
            level = level.withColumn("_before", F.array().cast("array<string>"))
        level = level.select("node", "title", F.array_append("_before", F.col("_name")).alias("path"))
        level.write.parquet(f"{path}/distance={step}")
    found = spark.read.schema(f"{schema}, distance int").parquet(path)
    return found.select("node", "title", "distance", "path")


def snapshots(distances: DataFrame, max_hops: int = 6) -> DataFrame:
    """``round, node, parent, distance``: for each round i in 0..max_hops-1,
    the reached nodes with distance <= i + 1."""
    first = F.greatest(F.col("distance") - 1, F.lit(0))
    rnd = F.explode(F.sequence(first, F.lit(max_hops - 1))).alias("round")
    return distances.where(F.col("distance") <= max_hops).select(rnd, "node", "parent", "distance")


def reach_by_distance(distances: DataFrame) -> DataFrame:
    """``distance, nodes``: how many nodes lie at each distance."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))


TREE_STATE_SCHEMA = "node string, anc string, hops bigint, done boolean"


def tree_depths(spark: SparkSession, nodes: DataFrame, root_prefix: str, work_dir: str) -> DataFrame:
    """Depth of every node of a forest given as ``node, parent`` (strings).

    A node whose parent starts with ``root_prefix`` is at depth 0; a node
    whose parent is another node is one deeper than that node.  When the
    parent chain reaches a missing node or loops, the depth is NULL.

    Pointer jumping: every node keeps a pointer to an ancestor and the
    number of hops to it, and each round replaces the pointer by the
    ancestor's own pointer, doubling the jump.  A node at depth d resolves
    in about ``log2(d + 1)`` rounds.  The loop stops when nothing is pending,
    when a round resolves nothing (what is left lies on or under a cycle),
    or after ``log2(n) + 1`` rounds, the exact bound for n nodes.  Each round
    writes the rows that it moved to ``work_dir/round=i``, so lineage stays flat
    and resolved rows stay in the round that resolved them.  One ancestor shared by a huge subtree is a single row on the
    lookup side of the join, which adaptive execution can split around.
    """
    state = nodes.select(
        F.col("node"),
        F.col("parent").alias("anc"),
        F.lit(1).cast("long").alias("hops"),
        F.col("parent").startswith(root_prefix).alias("done"),
    )
    paths = [f"{work_dir}/round=0"]
    state.write.parquet(paths[0])
    latest = state = spark.read.schema(TREE_STATE_SCHEMA).parquet(paths[0])
    total = state.count()
    limit = max(1, total.bit_length() + 1)
    previous_pending = None
    for r in range(1, limit + 1):
        pending_rows = latest.where(~F.col("done")).count()
        # A node at depth D has an ancestor at every smaller depth, so once a
        # round resolves nothing, whatever is still pending lies on or under
        # a cycle and will never resolve.
        if pending_rows == 0 or pending_rows == previous_pending:
            break
        previous_pending = pending_rows
        lookup = state.select(
            F.col("node").alias("anc"), F.col("anc").alias("_anc2"), F.col("hops").alias("_h2"), F.col("done").alias("_d2")
        )
        pending = latest.where(~F.col("done")).join(lookup, "anc", "left")
        missing = F.col("_anc2").isNull()
        jumped = pending.select(
            "node",
            F.when(missing, F.lit(None)).otherwise(F.col("_anc2")).alias("anc"),
            F.when(missing, F.lit(None)).otherwise(F.col("hops") + F.col("_h2")).alias("hops"),
            (missing | F.col("_d2")).alias("done"),
        )
        resolved = spark.read.schema(TREE_STATE_SCHEMA).parquet(*paths).where("done")
        paths.append(f"{work_dir}/round={r}")
        jumped.write.parquet(paths[-1])
        latest = spark.read.schema(TREE_STATE_SCHEMA).parquet(paths[-1])
        state = resolved.unionByName(latest)
    depth = F.when(F.col("done") & F.col("anc").isNotNull(), F.col("hops") - 1).cast("int")
    return state.select("node", depth.alias("depth"))


RANK_SCHEMA = "node bigint, score double, waiting double"


def page_importance(
    spark: SparkSession, lines: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """``node, rank`` of every node: the share of time that a reader spends on it
    who follows a random link with probability ``damping`` and else, or where a
    page has no links, opens a random page.  Ranks sum to 1.

    Random openings are the same for all pages, so ranks are in proportion to scores that are
    1 and what links hand on.  All pages first hand on the mean score, and then how far theirs
    has moved since.  A page waits until that is more than half the share ``tolerance`` of its
    score, so pages that have settled send nothing while others go on.  The rounds stop once all
    wait.  What is held back then would change scores by about ``tolerance / 2 * damping / (1 - damping)``.
    """
    degrees = node_degrees(lines)
    degrees.select("node", F.lit(1.0).alias("score"), F.lit(1.0).alias("waiting")).write.parquet(f"{work_dir}/round=0")
    known = spark.read.schema(RANK_SCHEMA).parquet(f"{work_dir}/round=0")
    number, moving, total = 0, known.count(), 1.0
    linking = degrees.where("out_degree > 0").count() / max(moving, 1)
    handed = F.lit(1 / (1 - damping * linking))
    links = link_edges(lines).join(degrees.select(F.col("node").alias("src"), "out_degree"), "src")
    ready = F.abs("waiting") > tolerance / 2 * F.col("score")
    with bucketed_edges(links.select("src", "dst", (damping / F.col("out_degree")).alias("weight")), f"{work_dir}/links") as stored_links:
        while moving:
            number += 1
            own = known.select("node", "score", F.when(ready, F.col("waiting") - handed).otherwise(F.col("waiting")).alias("waiting"))
            received = handed_on(stored_links, known.where(ready).select("node", handed.alias("rank")))
            received = received.select("node", F.col("received").alias("score"), F.col("received").alias("waiting"))
            sums = own.unionByName(received).groupBy("node").agg(F.sum("score").alias("score"), F.sum("waiting").alias("waiting"))
            measured = Observation()
            sums.observe(measured, F.count_if(ready).alias("moving"), F.sum("score").alias("total")).write.parquet(f"{work_dir}/round={number}")
            known = spark.read.schema(RANK_SCHEMA).parquet(f"{work_dir}/round={number}")
            moving, total, handed = measured.get["moving"], measured.get["total"], F.col("waiting")
    return known.select("node", (F.col("score") / total).alias("rank"))
