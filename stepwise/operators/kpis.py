"""Conversion KPIs and device cohorts.

KPIs are ratios of independently counted devices: completion (save over
exposure), follow-through (use over save, by devices and by events) and
upgrade-to-paid conversion (devices with an upgrade click and any paid event
in the same period, in either order). All three come from one scan and one
per-device aggregation (see ``flags``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.params import first_param, param_string
from stepwise.functions.rates import pct_even
from stepwise.operators.flags import device_flags
from stepwise.operators.periods import in_periods
from stepwise.spec import FunnelSpec, Period, period_frame

KPI_COLUMNS = [
    "period",
    "exposure_users",
    "save_users",
    "completion_rate",
    "save_events",
    "use_users",
    "use_events",
    "user_rate",
    "count_rate",
    "upgrade_click_users",
    "upgrade_and_paid_users",
    "upgrade_rate",
]


def kpi_flags(spec: FunnelSpec) -> dict[str, list[str]]:
    return {
        "exposure": spec.step_names_of(1),
        "save": spec.names("save"),
        "use": spec.names("use"),
        "upgrade": spec.names("upgrade_click"),
        "paid": spec.names("paid"),
    }


def kpi_device_rows(ev: DataFrame, spec: FunnelSpec, periods: list[Period], keys: list[str] | None = None) -> DataFrame:
    flags = kpi_flags(spec)
    names = list(dict.fromkeys(n for v in flags.values() for n in v))
    rows = in_periods(ev, periods, names)
    return device_flags(rows, {k: F.col("event_name").isin(v) for k, v in flags.items()}, keys)


def kpi_totals(per_device: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All KPI inputs per period from per-device flag counts."""
    keys = keys if keys is not None else ["period"]
    known = F.col("user_pseudo_id").isNotNull()
    upgraded = F.col("upgrade") > 0
    return per_device.groupBy(*keys).agg(
        F.count_if(known & (F.col("exposure") > 0)).alias("exposure_users"),
        F.count_if(known & (F.col("save") > 0)).alias("save_users"),
        F.sum("save").cast("long").alias("save_events"),
        F.count_if(known & (F.col("use") > 0)).alias("use_users"),
        F.sum("use").cast("long").alias("use_events"),
        # The NULL device, when it clicked upgrade, is one cohort member that never converts.
        F.count_if(upgraded).alias("upgrade_click_users"),
        F.count_if(known & upgraded & (F.col("paid") > 0)).alias("upgrade_and_paid_users"),
    )


def with_kpi_rates(totals: DataFrame) -> DataFrame:
    return (
        totals.withColumn("completion_rate", pct_even("save_users", "exposure_users"))
        .withColumn("user_rate", pct_even("use_users", "save_users"))
        .withColumn("count_rate", pct_even("use_events", "save_events"))
        .withColumn("upgrade_rate", pct_even("upgrade_and_paid_users", "upgrade_click_users"))
    )


def kpi_summary(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """The three KPIs side by side, one row per period, missing values 0."""
    totals = kpi_totals(kpi_device_rows(ev, spec, periods))
    grid = period_frame(spark, periods).select("period")
    filled = grid.join(totals, "period", "left").fillna(0)
    return with_kpi_rates(filled).select(*KPI_COLUMNS)


def completion_rate(summary: DataFrame) -> DataFrame:
    return summary.select(
        "period",
        F.col("exposure_users").alias("start_users"),
        F.col("save_users").alias("end_users"),
        F.col("completion_rate").alias("rate"),
    )


def follow_through(summary: DataFrame) -> DataFrame:
    return summary.select("period", "save_users", "save_events", "use_users", "use_events", "user_rate", "count_rate")


def upgrade_conversion(summary: DataFrame) -> DataFrame:
    return summary.select(
        "period",
        F.col("upgrade_click_users").alias("cohort_users"),
        F.col("upgrade_and_paid_users").alias("converted_users"),
        F.col("upgrade_rate").alias("rate"),
    )


def cohort(ev: DataFrame, periods: list[Period], names: list[str]) -> DataFrame:
    """Distinct devices per period with any listed event; a NULL device is one member."""
    return in_periods(ev, periods, list(dict.fromkeys(names))).select("period", "user_pseudo_id").distinct()


def cohort_overlap(
    spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period], role_a: str, role_b: str
) -> DataFrame:
    """Devices with role a, with role b, and with both in the same period, any order."""
    a, b = spec.names(role_a), spec.names(role_b)
    rows = in_periods(ev, periods, list(dict.fromkeys(a + b))).where(F.col("user_pseudo_id").isNotNull())
    per_device = device_flags(rows, {"a": F.col("event_name").isin(a), "b": F.col("event_name").isin(b)})
    totals = per_device.groupBy("period").agg(
        F.count_if(F.col("a") > 0).alias("a_users"),
        F.count_if(F.col("b") > 0).alias("b_users"),
        F.count_if((F.col("a") > 0) & (F.col("b") > 0)).alias("both_users"),
    )
    grid = period_frame(spark, periods).select("period")
    return grid.join(totals, "period", "left").fillna(0)


def upgrade_conversion_by_plan(ev: DataFrame, users: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Upgrade-to-paid conversion of non-NULL devices split by the device's plan.

    The per-device flags are joined to the user export after aggregation, so
    the join sees one row per (period, device), not one per event. The user
    export is not assumed small; the optimizer picks the join strategy.
    """
    per_device = kpi_device_rows(ev, spec, periods).where(
        F.col("user_pseudo_id").isNotNull() & (F.col("upgrade") > 0)
    )
    plans = users.select("user_pseudo_id", "plan")
    joined = per_device.join(plans, "user_pseudo_id", "left").withColumn("plan", F.coalesce("plan", F.lit("unknown")))
    totals = joined.groupBy("period", "plan").agg(
        F.count(F.lit(1)).alias("cohort_users"), F.count_if(F.col("paid") > 0).alias("converted_users")
    )
    return totals.withColumn("rate", pct_even("converted_users", "cohort_users"))


def paid_revenue(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Transactions and revenue per period and currency, each transaction once.

    A transaction is a ``transaction_id``; of the rows sharing one in a
    period, the earliest by event time is kept (a struct minimum, so further
    ties resolve deterministically on the remaining fields).
    """
    rows = in_periods(ev, periods, spec.names("paid")).withColumn("transaction_id", param_string("transaction_id"))
    rows = rows.where(F.col("transaction_id").isNotNull())
    first = F.min(
        F.struct(
            F.col("event_timestamp").alias("ts"),
            param_string("currency").alias("currency"),
            first_param("value")["double_value"].alias("value"),
            F.col("event_value_usd").alias("usd"),
        )
    ).alias("t")
    tx = rows.groupBy("period", "transaction_id").agg(first)
    return tx.groupBy("period", F.col("t.currency").alias("currency")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("t.value").alias("value_sum"),
        F.sum("t.usd").alias("usd_sum"),
    )

