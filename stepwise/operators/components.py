"""Connected components of a graph held as an edge table.

Every task first replaces its edges by stars: each node's edge to the smallest
node that it reaches by them. A graph of few edges is done then, without a
shuffle. For larger ones, large-star and small-star steps alternate on the stars of all
tasks: first every node hands its larger neighbours to its smallest one, then
every node hands its smaller neighbours to the smallest. The number of rounds
grows with the logarithm of the longest chain, and there is no limit on them.
Each round is checkpointed, so a lost executor repeats one round, not all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.session import in_few_parts, reliable_checkpoint

#: Edges that one task holds at a time.
EDGES_PER_TASK = 500_000


def _stars(edges: pa.Table) -> pa.RecordBatch:
    """Edges (hi, lo) from each node to the smallest that it reaches by ``edges`` (hi, lo), if that is another."""
    ends = np.concatenate([edges.column(i).to_numpy() for i in range(2)])
    nodes, places = np.unique(ends, return_inverse=True)
    a, b = np.split(places, 2)
    lowest = np.arange(len(nodes))
    while len(a):
        np.minimum.at(lowest, np.maximum(a, b), np.minimum(a, b))
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        a, b = lowest[a], lowest[b]
        apart = a != b
        a, b = a[apart], b[apart]
    others = lowest != np.arange(len(nodes))
    found = [pa.array(x, edges.schema.field(0).type) for x in (nodes[others], nodes[lowest[others]])]
    return pa.RecordBatch.from_arrays(found, ["hi", "lo"])


def _stars_of_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and sum(map(len, held)) + len(batch) > EDGES_PER_TASK:
            yield _stars(pa.Table.from_batches(held))
            held = []
        held.append(batch)
    if held:
        yield _stars(pa.Table.from_batches(held))


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when nothing changed."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) from ``edges`` (a, b): the smallest node that each node reaches.

    Nodes that are the smallest of their component, or have no edge to another
    node, are left out. Edges with a NULL end are ignored.
    """
    spark = edges.sparkSession
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    pairs = reliable_checkpoint(spark, pairs)
    rows = pairs.count()
    stars = pairs.coalesce(1 + rows // EDGES_PER_TASK).mapInArrow(_stars_of_tasks, pairs.schema)
    if rows <= EDGES_PER_TASK:
        return reliable_checkpoint(spark, stars).toDF("node", "component")
    pairs = reliable_checkpoint(spark, stars.distinct())
    before, now = None, _state(pairs)
    while now != before:
        rows = now[0]
        pairs = in_few_parts(pairs, rows)
        both = pairs.toDF("u", "v").unionByName(pairs.toDF("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = in_few_parts(both.where("v > u").join(lowest, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")), rows).distinct()
        large = in_few_parts(large, rows)
        parents = large.groupBy("hi").agg(F.min("lo").alias("m"))
        others = large.join(parents, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = in_few_parts(others.unionByName(parents.toDF("hi", "lo")), 2 * rows).distinct()
        pairs = reliable_checkpoint(spark, in_few_parts(pairs, rows))
        before, now = now, _state(pairs)
    return pairs.toDF("node", "component")
