"""Groups of nodes that can all reach each other over directed links.

Every node learns the first node that reaches it and the first that it reaches, in a fixed
random order.  Where both are the same node, they lie on a circle with it, so that node
names the group.  Nodes of one group always agree in both, so links between nodes that
differ can be dropped, and what is left is searched again.  As the order has nothing to do
with the links, about log(n) searches are enough; each takes as many rounds as its longest
shortest path.

Most link graphs have one very large group.  The first search starts from a single node that
many links lead through, which is nearly always in that group and settles it while each link
is used at most once in each direction.

A round moves what nodes have learned since the last one, never the links: these are
stored in buckets by the node that they are asked for, with the links of a hub cut into
slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corvid.operators.graph import bucketed_edges, link_edges, node_degrees

#: Links of one node that are kept together.
SLICE_LINKS = 1_000_000

#: What stands before and after a node that has learned of none: later than all others in the
#: order, and never equal.
_NONE_BEFORE, _NONE_AFTER = 2**63 - 1, 2**63 - 2

_NODES = "node bigint, slices int, through bigint"
_STATE = "node bigint, slices int, before bigint, after bigint, new_before boolean, new_after boolean"


def _both_ways(links: DataFrame, slice_links: int) -> tuple[DataFrame, DataFrame]:
    """Each link from both of its ends (``src, slice, dst, onward``), and per ``src``
    the number of ``slices`` and of links that lead ``through`` it (in or out, the fewer)."""
    ends = links.select("src", "dst", F.lit(True).alias("onward")).unionAll(links.select("dst", "src", F.lit(False)))
    through = F.least(F.count_if("onward"), F.count_if(~F.col("onward"))).alias("through")
    slices = ends.groupBy("src").agg(F.ceil(F.count("*") / slice_links).cast("int").alias("slices"), through)
    cut = ends.join(slices, "src").select("src", F.pmod(F.xxhash64("dst"), "slices").cast("int").alias("slice"), "dst", "onward")
    return cut, slices


def spread_first(links: DataFrame, state: DataFrame) -> DataFrame:
    """``node, before, after``: what nodes that moved tell those they link to (``before``)
    and those that link to them (``after``).  Nulls are not passed on."""
    told = state.where("moved").select(F.col("node").alias("src"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "before", "after")
    return links.join(told, ["src", "slice"]).select(
        F.col("dst").alias("node"), F.when(F.col("onward"), F.col("before")).alias("before"), F.when(~F.col("onward"), F.col("after")).alias("after")
    ).where("before IS NOT NULL OR after IS NOT NULL")


def _search(spark: SparkSession, links: DataFrame, work_dir: str, slice_links: int, from_hub: bool) -> DataFrame:
    """``node, before, after`` of every node of ``links``: the first nodes, in the order of
    their hashes, that reach it and that it reaches.  With ``from_hub`` only the node that most
    links lead through counts; others have it before or after them, or none."""
    cut, slices = _both_ways(links, slice_links)
    slices.withColumnRenamed("src", "node").write.parquet(f"{work_dir}/nodes")
    nodes = spark.read.schema(_NODES).parquet(f"{work_dir}/nodes")
    starts = F.col("node") == nodes.agg(F.max_by("node", "through")).first()[0] if from_hub else F.lit(True)
    own = F.xxhash64("node")  # no two numbers share this hash
    state = nodes.select(
        "node", "slices", F.when(starts, own).otherwise(_NONE_BEFORE).alias("before"), F.when(starts, own).otherwise(_NONE_AFTER).alias("after"),
        starts.alias("new_before"), starts.alias("new_after"),
    )
    number, moved = 0, 1
    with bucketed_edges(cut, f"{work_dir}/links", ["src", "slice"]) as stored_links:
        while moved:
            known = state.select("node", "slices", "before", "after", F.col("before").alias("was_before"), F.col("after").alias("was_after"))
            news = [F.when(F.col(f"new_{name}"), F.col(name)).alias(name) for name in ("before", "after")]
            told = spread_first(stored_links, state.select("node", "slices", *news, F.expr("new_before OR new_after").alias("moved")))
            merged = known.unionByName(told, allowMissingColumns=True).groupBy("node")
            least = merged.agg(*[F.min(name).alias(name) for name in known.columns[1:]])
            changed = [(F.col(name) < F.col(f"was_{name}")).alias(f"new_{name}") for name in ("before", "after")]
            counted, number = Observation(), number + 1
            found = least.select("node", "slices", "before", "after", *changed)
            found.observe(counted, F.count_if(F.expr("new_before OR new_after")).alias("moved")).write.parquet(f"{work_dir}/round={number}")
            moved = counted.get["moved"]
            state = spark.read.schema(_STATE).parquet(f"{work_dir}/round={number}")
    return state.select("node", "before", "after")


def mutual_groups(spark: SparkSession, lines: DataFrame, work_dir: str, slice_links: int = SLICE_LINKS) -> DataFrame:
    """``node, group_id, size, way_in, way_out`` of every node of the adjacency ``lines``.

    ``group_id`` is the least node of the group, and the ways tell whether a link leads into
    the group from outside or out of it.  A node that is on no circle is a group of its own.
    """
    nodes = node_degrees(lines).select("node")
    link_edges(lines).where("src <> dst").write.parquet(f"{work_dir}/links")
    all_links = left = spark.read.schema("src bigint, dst bigint").parquet(f"{work_dir}/links")
    settled = nodes.select("node", F.xxhash64("node").alias("label")).limit(0)
    number = 0
    while not left.isEmpty():
        number += 1
        path = f"{work_dir}/search={number}"
        found = _search(spark, left, path, slice_links, from_hub=number == 1)
        settled = settled.unionAll(found.where("before = after").select("node", F.col("before").alias("label")))
        # A settled node's links lead nowhere new, even to its own group.
        open_nodes = found.where("before <> after")
        ends = [open_nodes.select(F.col("node").alias(end), "before", "after") for end in ("src", "dst")]
        left.join(ends[0], "src").join(ends[1], ["dst", "before", "after"]).select("src", "dst").write.parquet(f"{path}/left")
        left = spark.read.schema("src bigint, dst bigint").parquet(f"{path}/left")
    # Nodes that ran out of links before they met a circle are alone.
    labels = nodes.join(settled, "node", "left").select("node", F.coalesce("label", F.xxhash64("node")).alias("label"))
    labels.write.parquet(f"{work_dir}/labels")
    labels = spark.read.schema("node bigint, label bigint").parquet(f"{work_dir}/labels")
    leads = all_links.join(labels.toDF("src", "source"), "src").join(labels.toDF("dst", "target"), "dst").where("source <> target")
    ways = leads.select(F.explode(F.array(
        F.struct(F.col("target").alias("label"), F.lit(True).alias("way_in"), F.lit(False).alias("way_out")),
        F.struct(F.col("source").alias("label"), F.lit(False).alias("way_in"), F.lit(True).alias("way_out")),
    )).alias("way")).select("way.*")
    facts = labels.select("label", "node", F.lit(1).alias("one")).unionByName(ways, allowMissingColumns=True).groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("one").alias("size"),
        F.coalesce(F.bool_or("way_in"), F.lit(False)).alias("way_in"), F.coalesce(F.bool_or("way_out"), F.lit(False)).alias("way_out"),
    )
    return labels.join(facts, "label").select("node", "group_id", "size", "way_in", "way_out")
