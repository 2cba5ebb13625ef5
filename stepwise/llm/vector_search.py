"""Exact top-k search by inner product with a pivot table.

Vectors gain one coordinate that gives them all the same length; the largest
inner products then belong to the nearest vectors, and distances obey the
triangle inequality. Distances of every vector to a few pivots are computed
once. Their largest difference from the query's own distances bounds the
distance from below, so candidates are visited in the order of their bounds
until no bound can reach the k-th best score. Queries and candidates meet in
blocks of fixed size, and the best of each block are merged.

Defined cases: rows whose id or vector is NULL, or whose vector is empty or has
a NULL or non-finite component, take no part; only vectors of equal length are
compared; a query is not its own candidate, nor are rows that repeat its id; ties
go to the smaller id; fewer than k candidates are all returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.session import reliable_checkpoint

BLOCK = 8192


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int, step: int = 256
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of the k best of a block for each query."""
    norms = (vectors**2).sum(axis=1)
    longest = norms.max(initial=0.0)
    lift = np.sqrt(longest - norms)

    def distances(x: np.ndarray, extra: np.ndarray) -> np.ndarray:
        squares = (x**2).sum(axis=1) + extra**2
        return np.sqrt(np.maximum(squares[:, None] + (pivots**2).sum(axis=1) - 2 * x @ pivots.T, 0))

    table, own = distances(vectors, lift), distances(queries, np.zeros(len(queries)))
    slack = 1e-6 * (1 + longest + (queries**2).sum(axis=1))  # rounding must not lose a tie
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for q, (name, query) in enumerate(zip(query_ids, queries, strict=True)):
        nearest = np.abs(table - own[q]).max(axis=1)
        most = (longest + query @ query - nearest**2) / 2 + slack[q]
        order = np.argsort(-most)
        best_ids, best = np.zeros(0, ids.dtype), np.zeros(0)
        for first in range(0, len(order), step):
            part = order[first : first + step]
            if len(best) == k and most[part[0]] < best[-1]:
                break
            part = part[ids[part] != name]
            best_ids, best = np.concatenate([best_ids, ids[part]]), np.concatenate([best, vectors[part] @ query])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
        found.append((np.full(len(best), name), best_ids, best))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))  # type: ignore[return-value]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = 24, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): for each row for which ``is_query`` holds, the k others with the largest inner product."""
    spark = vectors.sparkSession
    rows = vectors.select(vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("v"), is_query.alias("asks"))
    finite = F.forall("v", lambda x: F.coalesce(x.between(-1.7e308, 1.7e308), F.lit(False)))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0) & finite)
    rows = reliable_checkpoint(spark, rows.withColumn("size", F.size("v")).withColumn("row", F.monotonically_increasing_id()))
    counts = rows.agg(F.count("*"), F.sum(F.col("asks").cast("long"))).first()
    blocks, ask_blocks = (max(1, -(-int(n or 0) // BLOCK)) for n in counts)
    chosen = rows.orderBy(F.xxhash64("row"), "row").select("v").limit(pivots).collect()
    columns: dict[int, list] = {}
    for (v,) in chosen:
        columns.setdefault(len(v), []).append(v)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    ask_block = F.pmod(F.xxhash64("row"), F.lit(ask_blocks)).cast("int")
    keys = ["size", "block", "ask_block"]
    candidates = rows.select("size", block.alias("block"), every(ask_blocks).alias("ask_block"), "id", "v")
    queries = rows.where("asks").select("size", every(blocks).alias("block"), ask_block.alias("ask_block"), "id", "v")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        parts = []
        for table in (asked, held):
            values = table.column("v").combine_chunks()
            ids = table.column("id").to_numpy()
            parts += [ids, values.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1) if len(ids) else np.zeros((0, 0))]
        empty = np.zeros(0, np.int64)
        if not len(parts[0]) or not len(parts[2]):
            out = (empty, empty, np.zeros(0))
        else:
            wide = parts[1].shape[1]
            out = search_block(*parts, np.array(columns.get(wide, [np.zeros(wide)]), float), k)
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "id": pa.array(out[1], pa.int64()), "score": pa.array(out[2], pa.float64())})

    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
