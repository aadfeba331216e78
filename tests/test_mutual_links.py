"""Groups of mutually reachable nodes, against a plain search from every node."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from corvid.operators.graph import bucketed_edges, link_edges, node_degrees
from corvid.operators.mutual_links import mutual_groups, spread_first
from corvid.plans.graph import run_mutual_link_groups
from corvid.sources.tables import read_table


def expected_groups(links: dict[int, list[int]]) -> dict[int, tuple]:
    nodes = set(links) | {other for others in links.values() for other in others}
    reach = {}
    for start in nodes:
        seen, queue = {start}, [start]
        while queue:
            new = set(links.get(queue.pop(), [])) - seen
            seen |= new
            queue += new
        reach[start] = seen
    groups = {node: frozenset(other for other in reach[node] if node in reach[other]) for node in nodes}
    edges = [(a, b) for a, others in links.items() for b in others if groups[a] != groups[b]]
    ins, outs = {groups[b] for _, b in edges}, {groups[a] for a, _ in edges}
    return {node: (min(group), len(group), group in ins, group in outs) for node, group in groups.items()}


def found_groups(spark, lines, path, **options) -> dict[int, tuple]:
    rows = mutual_groups(spark, spark.createDataFrame([(line,) for line in lines], "line string"), path, **options).collect()
    assert len({row.node for row in rows}) == len(rows)
    return {row.node: tuple(row)[1:] for row in rows}


@pytest.mark.parametrize("links_per_node", [1, 2])
def test_random_graphs(spark, tmp_dir, links_per_node):
    rng = random.Random(links_per_node)
    links = {node: [rng.randrange(70) for _ in range(rng.randrange(2 * links_per_node + 1))] for node in range(0, 60)}
    links[3] = list(range(40))  # a hub, cut into slices below
    lines = [f"{node}: {' '.join(map(str, others))} " for node, others in links.items()]
    assert found_groups(spark, [*lines, *lines[:5], "junk", "", None], f"{tmp_dir}/a", slice_links=7) == expected_groups(links)


def test_circles_chains_and_lone_nodes(spark, tmp_dir):
    links = {1: [2], 2: [3], 3: [1, 4], 4: [5], 5: [6], 6: [5], 7: [7], 8: [], 9: [1, 9]}
    lines = [f"{node}: {' '.join(map(str, others))}" for node, others in links.items()]
    assert found_groups(spark, lines, f"{tmp_dir}/b") == {
        **{node: (1, 3, True, True) for node in (1, 2, 3)}, 4: (4, 1, True, True), **{node: (5, 2, True, False) for node in (5, 6)},
        7: (7, 1, False, False), 8: (8, 1, False, False), 9: (9, 1, False, True),
    }


def test_no_links(spark, tmp_dir):
    assert found_groups(spark, ["junk"], f"{tmp_dir}/c") == {}


def test_turned_links_swap_the_ways(spark, odd_dir, tmp_dir):
    """On the whole table, turning all links round changes nothing but the ways."""
    lines = read_table(spark, odd_dir, "links")
    turned = link_edges(lines).select(F.concat_ws(": ", "dst", "src").alias("line"))
    alone = node_degrees(lines).select(F.concat("node", F.lit(":")).alias("line"))
    straight = {row.node: tuple(row)[1:] for row in run_mutual_link_groups(spark, odd_dir).collect()}
    back = {row.node: tuple(row)[1:] for row in mutual_groups(spark, turned.unionAll(alone), f"{tmp_dir}/d").collect()}
    assert back == {node: (group, size, way_out, way_in) for node, (group, size, way_in, way_out) in straight.items()}


def test_rounds_do_not_move_the_links(spark, tmp_dir):
    links = spark.createDataFrame([(1, 0, 2, True)], "src bigint, slice int, dst bigint, onward boolean")
    state = spark.createDataFrame([(1, 1, 5, 5, True)], "node bigint, slices int, before bigint, after bigint, moved boolean")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with bucketed_edges(links, f"{tmp_dir}/links", ["src", "slice"]) as stored:
            plan = spread_first(stored, state)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1


def test_a_large_group_is_told_once(spark, tmp_dir):
    """However many nodes a group has, the first search tells each of them once that it is in it."""
    rng = random.Random(5)
    lines = [f"{node}: {(node + 1) % 200} {rng.randrange(200)}" for node in range(200)]
    assert set(found_groups(spark, lines, f"{tmp_dir}/e").values()) == {(0, 200, False, False)}
    rounds = spark.read.schema("node bigint, before bigint, after bigint").parquet(f"{tmp_dir}/e/search=1/round=*")
    known = rounds.groupBy("node").agg(F.count_distinct("before").alias("before"), F.count_distinct("after").alias("after"))
    assert known.where("before > 2 OR after > 2").isEmpty()
