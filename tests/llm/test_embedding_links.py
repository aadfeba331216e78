"""Every link is found where vectors vary mainly in a few directions, as those of texts do.
The vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from corvid.llm import embedding_duplicates
from corvid.llm.embedding_duplicates import list_groups, near_duplicate_vectors


@pytest.mark.parametrize("size,directions,block", [(64, 8, None), (64, 64, None), (256, 16, None), (64, 16, 50)])
def test_all_links(spark, monkeypatch, size, directions, block):
    if block:
        monkeypatch.setattr(embedding_duplicates, "BLOCK_VALUES", size * block)
    rng = np.random.default_rng(size + directions)
    scale = np.where(np.arange(size) < directions, 1.0, 0.02)
    base = rng.normal(size=(2000, size)) * scale
    near = base[:1000] + rng.normal(size=(1000, size)) * scale * rng.uniform(0.1, 0.5, (1000, 1))
    vectors = np.concatenate([base, near])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert linked.sum() > 1000
    least = np.arange(len(unit))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(least)).min(1))
        if (lower == least).all():
            break
        least = lower
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {row.vec_id: (row.n_links, row.component_id) for row in near_duplicate_vectors(table).collect()}
    assert found == {i: (int(n), int(c)) for i, (n, c) in enumerate(zip(linked.sum(1), least))}


def test_lists_are_not_copied_for_their_visitors(spark):
    columns = "id long, copies long, unit array<double>, home int, codes array<int>, error double, asks array<int>, bits long"
    placed = spark.range(6000).selectExpr(
        "id", "1L AS copies", "array(1D) AS unit", "int(id % 2) AS home", "array(0) AS codes", "0D AS error", "array(int(1 - id % 2)) AS asks", "1L AS bits"
    ).to(spark.createDataFrame([], columns).schema)
    members, queries = list_groups(placed, 10_000)
    assert (members.count(), queries.count()) == (6000, 12_000)
