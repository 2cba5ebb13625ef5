"""Funnel step counts and conversion.

The funnel is open and unordered: each step counts its own events and
devices, whatever the device did before. Rates can therefore pass 100.
Distinct devices are exact; a device with several exit events counts once
in the exit step because the step, not the event name, is the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.functions.rates import share_up
from stepwise.operators.periods import in_periods, measures
from stepwise.spec import FunnelSpec, Period


def step_rows(ev: DataFrame, spec: FunnelSpec, periods: list[Period], max_step: int | None = None) -> DataFrame:
    """Funnel events of the period window, tagged with period and step number."""
    return in_periods(ev, periods, spec.step_names(max_step)).withColumn("step_no", spec.step_no(max_step=max_step))


def period_step_grid(spark: SparkSession, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    rows = [(p.name, no, step) for p in periods for no, step, _ in spec.steps]
    return spark.createDataFrame(rows, "period string, step_no int, step string")


def zero_fill(grid: DataFrame, counts: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Left-join counts onto a grid of keys that must all appear; absent counts are 0."""
    out = grid.join(counts, keys, "left")
    return out.fillna(0, subset=cols)


def step_counts(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """(period, step_no, step, events, users) for every period and step, zero-filled."""
    counts = step_rows(ev, spec, periods).groupBy("period", "step_no").agg(*measures())
    return zero_fill(period_step_grid(spark, spec, periods), counts, ["period", "step_no"], ["events", "users"]).select(
        "period", "step_no", "step", "events", "users"
    )


def with_conversion(steps: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add step-to-step and overall conversion to per-step users.

    step_rate divides by the previous step's users and is 100 on step 1;
    overall_rate divides by step 1's users. Both are shares: 1 decimal,
    exact halves up, 0 on a zero denominator.
    """
    keys = ["period"] + list(by or [])
    w = Window.partitionBy(*keys).orderBy("step_no")
    first_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("users").over(w)
    first = F.first("users").over(first_w)
    return steps.withColumn(
        "step_rate", F.when(prev.isNull(), F.lit(100.0)).otherwise(share_up("users", prev))
    ).withColumn("overall_rate", share_up("users", first))


def conversion(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    return with_conversion(step_counts(spark, ev, spec, periods))


def step_counts_by(
    spark: SparkSession,
    ev: DataFrame,
    spec: FunnelSpec,
    periods: list[Period],
    by: list[str],
    users_col: str = "user_pseudo_id",
    any_event: bool = False,
) -> DataFrame:
    """Step counts split by extra columns; every step of a present group, zero-filled.

    A group is present in a period when it has at least one funnel event
    there, or with ``any_event`` at least one event of any name. Its missing
    steps are generated from the literal step list, so no join against the
    step table is needed.
    """
    rows = step_rows(ev, spec, periods)
    counts = rows.groupBy("period", *by, "step_no").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(users_col).alias("users")
    )
    step_nos = F.array(*[F.lit(no) for no, _, _ in spec.steps])
    present = in_periods(ev, periods) if any_event else counts
    grid = present.select("period", *by).distinct().select("period", *by, F.explode(step_nos).alias("step_no"))
    # Group columns may be NULL (a NULL country is a group), so they join null-safely.
    keys = ["period", *by, "step_no"]
    right = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], "events", "users")
    cond = [grid[k].eqNullSafe(right[f"_{k}"]) for k in keys]
    out = grid.join(right, cond, "left").select(*[grid[k] for k in keys], "events", "users")
    return out.fillna(0, subset=["events", "users"]).withColumn("step", spec.step_label())


def user_step_activity(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Per period and non-NULL device, its rows of each step (0 when none).

    One aggregation keyed by (period, device): the hot device of a skewed log
    is one key per period, reduced map-side before the shuffle.
    """
    rows = step_rows(ev, spec, periods).where(F.col("user_pseudo_id").isNotNull())
    cols = [F.count_if(F.col("step_no") == no).alias(step) for no, step, _ in spec.steps]
    return rows.groupBy("period", "user_pseudo_id").agg(*cols)


def deepest_step(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Devices per period by the largest step number among their funnel events."""
    rows = step_rows(ev, spec, periods).where(F.col("user_pseudo_id").isNotNull())
    deepest = rows.groupBy("period", "user_pseudo_id").agg(F.max("step_no").alias("step_no"))
    counts = deepest.groupBy("period", "step_no").agg(F.count(F.lit(1)).alias("users"))
    grid = period_step_grid(spark, spec, periods).select("period", "step_no")
    return zero_fill(grid, counts, ["period", "step_no"], ["users"])
