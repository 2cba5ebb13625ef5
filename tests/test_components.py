"""Connected components: long chains, stars and ties."""

from __future__ import annotations

import random

import pytest

from stepwise.operators import components
from stepwise.operators.components import connected_components


def test_long_chain_and_star(spark):
    rng = random.Random(1)
    names = list(range(1, 502))
    rng.shuffle(names)
    edges = list(zip(names, names[1:], strict=False)) + [(1000, i) for i in range(1001, 1200)] + [(7000, 7000), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 502)} | {i: 1000 for i in range(1001, 1200)}


@pytest.mark.parametrize("kind", ["long", "string"])
def test_more_edges_than_a_task_holds(spark, monkeypatch, kind):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 60)
    names = [f"é{i:03}" if kind == "string" else i for i in range(300)]
    order = random.Random(2).sample(names, len(names))
    edges = [*zip(order, order[1:], strict=False), (order[0], order[0]), (None, order[0]), (order[1], order[0])]
    found = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}").repartition(7)).collect()
    assert sorted(map(tuple, found)) == [(n, names[0]) for n in names[1:]]


def test_a_small_graph_takes_few_jobs(spark):
    """The driver keeps records of every job and threads for every shuffle, so long chains must not add to them."""
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")
    spark.sparkContext.setJobGroup("small graph", "")
    try:
        assert connected_components(edges).count() == 300
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("small graph")) <= 12
