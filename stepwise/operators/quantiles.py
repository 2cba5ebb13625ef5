"""Exact nearest-rank percentiles without sorting a whole group in one task.

The nearest-rank p-quantile of n values is the value at position
``ceil(p * n)`` in ascending order. Sorting all values of a group in one
window partition would put a whole period's devices in one task, so the
rank is found in two passes instead:

1. one aggregation gives n and approximate quantiles just below and above p
   (rank error at most n / ``accuracy``, far inside the bracket ``eps``);
2. values below the lower bracket are counted together, values inside it
   (about ``2 * eps * n``) once for each distinct value, and the running sum
   of these counts gives the value at the rank. Ties therefore cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    eps: float = 0.002,
    accuracy: int = 100_000,
) -> DataFrame:
    """Per group: ``n`` and one column per name in ``probs`` with the exact nearest-rank value."""
    names = list(probs)
    brackets = []
    for name in names:
        p = probs[name]
        brackets += [max(p - eps, 0.0), min(p + eps, 1.0)]
    stats = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, brackets, accuracy).alias("bracket"),
    )
    wanted = F.array(*[F.struct(F.lit(n).alias("q"), F.lit(probs[n]).alias("p"), F.lit(i).alias("i")) for i, n in enumerate(names)])
    vals = df.where(F.col(value).isNotNull()).join(stats, keys).select(
        *keys, F.col(value).alias("v"), "n", "bracket", F.explode(wanted).alias("w")
    )
    lo, hi = F.col("bracket")[F.col("w.i") * 2], F.col("bracket")[F.col("w.i") * 2 + 1]
    counts = vals.where(F.col("v") <= hi).groupBy(
        *keys,
        F.col("w.q").alias("q"),
        F.ceil(F.col("w.p") * F.col("n")).cast("long").alias("k"),
        F.when(F.col("v") >= lo, F.col("v")).alias("v"),  # NULL stands for all values below
    ).agg(F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(*keys, "q").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    picked = counts.withColumn("upto", F.sum("copies").over(w)).where(F.col("upto") >= F.col("k"))
    wide = picked.groupBy(*keys).agg(*[F.min(F.when(F.col("q") == n, F.col("v"))).alias(n) for n in names])
    return stats.select(*keys, "n").join(wide, keys, "left")
