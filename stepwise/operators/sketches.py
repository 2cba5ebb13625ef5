"""Distinct devices of any date ranges and their overlap, from small stored daily summaries.

Each event day and funnel step has one theta sketch, which keeps up to 65,536 hashes
of device ids: exact below that many devices, a standard error of 0.4% beyond. Sketches
unite and intersect, so a new range needs no event, only the sketches of its days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.dates import parse_day
from stepwise.operators.approx import SKETCH_SIZE
from stepwise.spec import FunnelSpec


def write_daily_sketches(ev: DataFrame, spec: FunnelSpec, path: str) -> None:
    """Store (event_day, step_no, sketch) of all rows in the new folder ``path``."""
    rows = ev.where(F.col("event_name").isin(spec.step_names()) & F.col("user_pseudo_id").isNotNull())
    rows = rows.select(parse_day("event_date").alias("event_day"), spec.step_no().alias("step_no"), "user_pseudo_id")
    daily = rows.where("event_day IS NOT NULL").groupBy("event_day", "step_no")
    daily.agg(F.theta_sketch_agg("user_pseudo_id", SKETCH_SIZE).alias("sketch")).write.parquet(path)


def range_users(spark: SparkSession, path: str, spec: FunnelSpec, a: tuple[dt.date, dt.date], b: tuple[dt.date, dt.date]) -> DataFrame:
    """Per funnel step: devices in range ``a``, in ``b``, in either and in both (first and last day, inclusive)."""
    daily = spark.read.parquet(path)
    day = F.col("event_day")
    in_a, in_b = day.between(*map(F.lit, a)), day.between(*map(F.lit, b))

    def united(inside: Column) -> Column:
        return F.theta_union_agg(F.when(inside, F.col("sketch")), SKETCH_SIZE)

    def estimate(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")

    sums = daily.where(in_a | in_b).groupBy("step_no").agg(united(in_a).alias("a"), united(in_b).alias("b"), united(in_a | in_b).alias("either"))
    users = sums.select(
        "step_no",
        estimate(F.col("a")).alias("users_a"),
        estimate(F.col("b")).alias("users_b"),
        estimate(F.col("either")).alias("users_either"),
        estimate(F.theta_intersection("a", "b")).alias("users_both"),
    )
    return spec.step_frame(spark).join(users, "step_no", "left").fillna(0)
