"""Every table job plans to JVM-side operators only: no Python evaluation,
no Cartesian product and no nested-loop join."""

from __future__ import annotations

import importlib
import inspect
import os
import pkgutil

import pytest

import corvid.plans
import corvid.streaming
from corvid.operators.graph import bucketed_edges, handed_on, next_nodes

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _jobs():
    found = []
    for package in (corvid.plans, corvid.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_") and fn.__module__ == module.__name__:
                    found.append((f"{info.name}.{name}", fn))
    return found


@pytest.mark.parametrize("name,job", _jobs(), ids=[n for n, _ in _jobs()])
def test_plan_has_no_python_or_cartesian_steps(spark, name, job):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = job(spark, tables)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_edges_stay_where_they_are(spark, tmp_dir):
    """Only the small side of a search or ranking round is shuffled."""
    edges = spark.range(5000).selectExpr("id AS src", "(id * 7) % 5000 AS dst", "0.5D AS weight")
    nodes = spark.range(5000).selectExpr("id AS node", "id AS src", "1.0D AS rank")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with bucketed_edges(edges, f"{tmp_dir}/edges") as stored:
            for step in (next_nodes(stored, nodes.select("src")), handed_on(stored, nodes)):
                plan = step._jdf.queryExecution().executedPlan().toString()
                # Sides of the join are indented below it; the stored edges are the first.
                edge_side = plan[plan.index("SortMergeJoin") :].split("FileScan")[0]
                assert "Exchange" not in edge_side and "FileScan parquet" in plan, plan
                assert step.count() > 0
        assert not [table for table in spark.catalog.listTables() if table.name.startswith("edges_")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
