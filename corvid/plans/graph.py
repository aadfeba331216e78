"""Link-graph jobs: edges, degrees, breadth-first distances, shortest path,
per-round snapshots and reach by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import graph as g
from corvid.operators.mutual_links import mutual_groups
from corvid.session import work_path
from corvid.sources.tables import read_table

DEFAULT_SOURCE = 1
DEFAULT_TARGET = 50
MAX_HOPS = 6

_WS = r"[ \t\n\r\f\v]"
# DuckDB form of the adjacency-line rule and the distinct edge set.
_EDGES_SQL = rf"""
valid AS (
  SELECT line FROM links
  WHERE regexp_full_match(line, '{_WS}*[0-9]+{_WS}*:({_WS}*[0-9]+({_WS}+[0-9]+)*)?{_WS}*')
),
heads AS (SELECT DISTINCT CAST(regexp_extract(line, '^{_WS}*([0-9]+)', 1) AS BIGINT) AS node FROM valid),
edges AS (
  SELECT DISTINCT src, CAST(dst AS BIGINT) AS dst FROM (
    SELECT CAST(regexp_extract(line, '^{_WS}*([0-9]+)', 1) AS BIGINT) AS src,
           unnest(regexp_extract_all(substr(line, strpos(line, ':') + 1), '[0-9]+')) AS dst
    FROM valid
  )
)"""

LINK_EDGES_SQL = f"WITH {_EDGES_SQL}\nSELECT src, dst FROM edges\n"

NODE_DEGREES_SQL = f"""
WITH {_EDGES_SQL},
nodes AS (SELECT node FROM heads UNION SELECT src FROM edges UNION SELECT dst FROM edges),
o AS (SELECT src AS node, count(*) AS c FROM edges GROUP BY src),
i AS (SELECT dst AS node, count(*) AS c FROM edges GROUP BY dst)
SELECT n.node, coalesce(o.c, 0) AS out_degree, coalesce(i.c, 0) AS in_degree
FROM nodes n LEFT JOIN o ON n.node = o.node LEFT JOIN i ON n.node = i.node
"""


def bfs_sql(source: int = DEFAULT_SOURCE, max_hops: int = MAX_HOPS) -> str:
    """DuckDB statement for the distance table, one CTE per level."""
    parts = [_EDGES_SQL, f"l0 AS (SELECT CAST({int(source)} AS BIGINT) AS node, CAST(NULL AS BIGINT) AS parent, 0 AS distance)"]
    parts.append("k0 AS (SELECT node FROM l0)")
    for d in range(1, max_hops + 1):
        parts.append(
            f"l{d} AS (SELECT e.dst AS node, min(e.src) AS parent, {d} AS distance "
            f"FROM edges e JOIN l{d - 1} p ON e.src = p.node "
            f"WHERE e.dst NOT IN (SELECT node FROM k{d - 1}) GROUP BY e.dst)"
        )
        parts.append(f"k{d} AS (SELECT node FROM k{d - 1} UNION ALL SELECT node FROM l{d})")
    union = " UNION ALL ".join(f"SELECT * FROM l{d}" for d in range(max_hops + 1))
    parts.append(f"dist AS ({union})")
    return "WITH " + ",\n".join(parts)


BFS_DISTANCES_SQL = bfs_sql() + "\nSELECT node, parent, CAST(distance AS INTEGER) AS distance FROM dist\n"

REACH_BY_DISTANCE_SQL = bfs_sql() + "\nSELECT CAST(distance AS INTEGER) AS distance, count(*) AS nodes FROM dist GROUP BY distance\n"

BFS_SNAPSHOTS_SQL = bfs_sql() + (
    "\nSELECT CAST(r.round AS INTEGER) AS round, d.node, d.parent, CAST(d.distance AS INTEGER) AS distance\n"
    f"FROM dist d, range(0, {MAX_HOPS}) AS r(round) WHERE d.distance <= r.round + 1\n"
)


def shortest_path_sql(source: int = DEFAULT_SOURCE, target: int = DEFAULT_TARGET) -> str:
    return bfs_sql(source).replace("WITH ", "WITH RECURSIVE ", 1) + (
        f",\nwalk AS (SELECT distance AS step, node, parent FROM dist WHERE node = {int(target)} "
        "UNION ALL SELECT d.distance, d.node, d.parent FROM walk w JOIN dist d ON d.node = w.parent)\n"
        "SELECT CAST(step AS INTEGER) AS step, node FROM walk ORDER BY step\n"
    )


SHORTEST_PATH_SQL = shortest_path_sql()

NAMED_LINK_PATHS_SQL = bfs_sql().replace("WITH ", "WITH RECURSIVE ", 1) + """,
named AS (
  SELECT d.node, d.parent, d.distance, t.title, coalesce(t.title, CAST(d.node AS VARCHAR)) AS name
  FROM dist d LEFT JOIN page_titles t ON d.node = t.node
),
walk AS (
  SELECT node, title, distance, [name] AS path FROM named WHERE distance = 0
  UNION ALL
  SELECT n.node, n.title, n.distance, list_append(w.path, n.name) FROM walk w JOIN named n ON n.parent = w.node
)
SELECT node, title, CAST(distance AS INTEGER) AS distance, path FROM walk
"""


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "links")


def run_link_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.link_edges(_links(spark, tables_dir))


def run_node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return g.node_degrees(_links(spark, tables_dir))


def search(
    spark: SparkSession,
    tables_dir: str,
    source: int = DEFAULT_SOURCE,
    max_hops: int = MAX_HOPS,
    target: int | None = None,
    work_dir: str | None = None,
) -> g.SearchResult:
    """Run the breadth-first search over the ``links`` table."""
    edges = g.link_edges(_links(spark, tables_dir))
    return g.bfs_distances(spark, edges, source, work_dir or work_path(spark, "bfs"), max_hops, target)


def run_bfs_distances(
    spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE, target: int | None = None
) -> DataFrame:
    """``node, parent, distance`` of every node reached within six hops; the
    known paths after each round are in the search's ``rounds`` folder."""
    return search(spark, tables_dir, source, MAX_HOPS, target).distances


def run_shortest_path(
    spark: SparkSession,
    tables_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    output: str | None = None,
) -> DataFrame:
    """``step, node`` of a shortest path, written as JSON lines to ``output``."""
    result = search(spark, tables_dir, source, MAX_HOPS, target)
    path = output or work_path(spark, "shortest_path")
    g.shortest_path(spark, result, target).write.json(path)
    return spark.read.schema("step int, node bigint").json(path).orderBy("step")


def run_named_link_paths(
    spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE, output: str | None = None
) -> DataFrame:
    """Shortest paths to all nodes within six hops in page names, written to ``output``."""
    result = search(spark, tables_dir, source, MAX_HOPS)
    titles = read_table(spark, tables_dir, "page_titles")
    return g.named_paths(spark, result.distances, titles, output or work_path(spark, "named_paths"), MAX_HOPS)


def run_bfs_snapshots(
    spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE, output: str | None = None
) -> DataFrame:
    """Known paths after each round, one ``round=<i>`` folder per round."""
    result = search(spark, tables_dir, source, MAX_HOPS)
    path = output or work_path(spark, "bfs_snapshots")
    g.snapshots(result.distances, MAX_HOPS).write.partitionBy("round").parquet(path)
    back = spark.read.schema("node bigint, parent bigint, distance int, round int").parquet(path)
    return back.select("round", "node", "parent", "distance")


def run_reach_by_distance(spark: SparkSession, tables_dir: str, source: int = DEFAULT_SOURCE) -> DataFrame:
    return g.reach_by_distance(search(spark, tables_dir, source, MAX_HOPS).distances)


def run_page_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, title, rank`` of every page of the link graph; ``title`` is null where
    the page has no name."""
    ranks = g.page_importance(spark, _links(spark, tables_dir), work_path(spark, "page_importance"))
    titles = read_table(spark, tables_dir, "page_titles", ["node", "title"])
    return ranks.join(titles, "node", "left").select("node", "title", "rank")


def run_mutual_link_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``node, group_id, size, way_in, way_out``: pages that can all reach each other, and
    whether links lead into their group and out of it.  A group without a way out is a dead
    end, one without a way in is found by no reader from outside."""
    return mutual_groups(spark, _links(spark, tables_dir), work_path(spark, "mutual_links"))
