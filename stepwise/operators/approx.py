"""Approximate variants for cheap, frequent refreshes.

Distinct devices use one theta sketch for each group. It keeps up to 65,536
hashes, so a group with fewer devices is counted exactly and a larger one with
a standard error of 0.4%.
Event counts stay exact. Quantiles use Spark's approximate percentile with
rank error at most n / ``accuracy``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day
from stepwise.operators.funnel import period_step_grid, step_rows, zero_fill
from stepwise.spec import FunnelSpec, Period

SKETCH_SIZE = 16  # log2 of the hashes kept for a group


def approx_users(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: exact ``events`` and estimated ``users``."""
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_pseudo_id", SKETCH_SIZE))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), F.coalesce(users, F.lit(0)).cast("long").alias("users"))


def approx_step_users(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    counts = approx_users(step_rows(ev, spec, periods), ["period", "step_no"])
    grid = period_step_grid(spark, spec, periods)
    return zero_fill(grid, counts, ["period", "step_no"], ["events", "users"]).select(
        "period", "step_no", "step", "events", "users"
    )


def approx_daily_event_users(ev: DataFrame) -> DataFrame:
    rows = ev.withColumn("event_day", parse_day("event_date")).where(F.col("event_day").isNotNull())
    return approx_users(rows, ["event_day", "event_name"])


def approx_quantiles(per_device: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per period: devices and approximate p50/p90 of ``seconds``."""
    return per_device.groupBy("period").agg(
        F.count(F.lit(1)).alias("users"),
        F.percentile_approx("seconds", [0.5, 0.9], accuracy).alias("q"),
    ).select("period", "users", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds"))


def sampled_step_users(
    spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period], percent: int = 10
) -> DataFrame:
    """Funnel users estimated from a fixed hash sample of devices, scaled by 100 / percent.

    The sample keeps every row of a sampled device, so the estimate is
    unbiased and stable from run to run; NULL devices are outside the sample.
    """
    bucket = F.pmod(F.xxhash64("user_pseudo_id"), F.lit(100))
    rows = step_rows(ev, spec, periods).where(F.col("user_pseudo_id").isNotNull() & (bucket < percent))
    counts = rows.groupBy("period", "step_no").agg(
        F.count(F.lit(1)).alias("sampled_events"), F.count_distinct("user_pseudo_id").alias("sampled_users")
    )
    grid = period_step_grid(spark, spec, periods)
    scale = 100.0 / percent
    out = zero_fill(grid, counts, ["period", "step_no"], ["sampled_events", "sampled_users"])
    return out.select(
        "period",
        "step_no",
        "step",
        "sampled_users",
        F.round(F.col("sampled_users") * scale).cast("long").alias("estimated_users"),
        F.round(F.col("sampled_events") * scale).cast("long").alias("estimated_events"),
    )
