"""Breakdowns of single funnel steps: entry points, sources, exits, features.

All take the raw export, a ``FunnelSpec`` and resolved periods. Groups that
have no rows in a period give no row unless the analysis says it always
returns one; those are zero-filled from the literal period list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.functions.params import param_string
from stepwise.functions.rates import share_up
from stepwise.operators.flags import device_flags, flag_totals
from stepwise.operators.periods import in_periods, measures
from stepwise.spec import FunnelSpec, Period, period_frame

# Source pages compared by the source split: studio creation and the voice library.
HIGHLIGHTED_SOURCES = ("/studio/create", "/voices/library")


def period_totals(spark: SparkSession, rows: DataFrame, periods: list[Period]) -> DataFrame:
    """(period, events, users) over tagged rows; one row per period, zeros when empty."""
    counts = rows.groupBy("period").agg(*measures())
    grid = period_frame(spark, periods).select("period")
    return grid.join(counts, "period", "left").fillna(0, subset=["events", "users"])


def ranked(df: DataFrame, order: list[Column], partition: str = "period") -> DataFrame:
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(partition).orderBy(*order)))


def event_counts(ev: DataFrame, periods: list[Period], names: list[str]) -> DataFrame:
    """(period, event_name, events, users) for listed names present in the period."""
    unique = list(dict.fromkeys(names))
    return in_periods(ev, periods, unique).groupBy("period", "event_name").agg(*measures())


def composite_counts(spark: SparkSession, ev: DataFrame, periods: list[Period], names: list[str]) -> DataFrame:
    """Several names as one step: total rows, each device once; zeros when empty."""
    return period_totals(spark, in_periods(ev, periods, list(dict.fromkeys(names))), periods)


def entry_distribution(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    counts = event_counts(ev, periods, spec.names("entry_a", "entry_b"))
    return ranked(counts, [F.desc("users"), F.asc("event_name")]).select(
        "period", "rank", "event_name", "events", "users"
    )


def unknown_label(value: Column) -> Column:
    """NULL or empty -> 'unknown', other values unchanged."""
    return F.when(value.isNull() | (value == ""), F.lit("unknown")).otherwise(value)


def param_counts(ev: DataFrame, periods: list[Period], names: list[str], key: str) -> DataFrame:
    """(period, value, events, users) grouped by the raw first value of ``key``."""
    rows = in_periods(ev, periods, names).withColumn("value", param_string(key))
    return rows.groupBy("period", "value").agg(*measures())


def add_sources(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    return param_counts(ev, periods, spec.step_names_of(2), "from")


def top_add_sources(ev: DataFrame, spec: FunnelSpec, periods: list[Period], k: int = 5) -> DataFrame:
    """The ``k`` raw ``from`` values with most users per period, relabelled after the cut."""
    counts = add_sources(ev, spec, periods)
    top = ranked(counts, [F.desc("users"), F.asc_nulls_last("value")]).where(F.col("rank") <= k)
    return top.select("period", "rank", "value", unknown_label(F.col("value")).alias("label"), "events", "users")


def canonical_source(value: Column) -> Column:
    """Trimmed, lower-cased source page; 'unknown' when NULL or empty."""
    return F.when(value.isNull() | (value == ""), F.lit("unknown")).otherwise(F.lower(F.trim(value)))


def add_source_distribution(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Every raw source value with its canonical form and the canonical form's users."""
    rows = in_periods(ev, periods, spec.step_names_of(2)).withColumn("value", param_string("from"))
    rows = rows.withColumn("canonical", canonical_source(F.col("value")))
    raw = rows.groupBy("period", "value", "canonical").agg(*measures())
    canon = rows.groupBy("period", "canonical").agg(F.count_distinct("user_pseudo_id").alias("canonical_users"))
    return raw.join(canon, ["period", "canonical"]).select(
        "period", "value", "canonical", "events", "users", "canonical_users"
    )


def role_usage(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period], role: str) -> DataFrame:
    """(period, events, users) of one role; one row per period, zeros when empty."""
    return period_totals(spark, in_periods(ev, periods, spec.names(role)), periods)


def description_values(rows: DataFrame) -> DataFrame:
    return rows.withColumn("description", param_string("description")).withColumn(
        "original", param_string("original_description")
    )


def description_edits(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Devices that saved a description, and those whose description differed from the original."""
    rows = description_values(in_periods(ev, periods, spec.names("save_description")))
    changed = F.col("description").isNotNull() & F.col("original").isNotNull() & (F.col("description") != F.col("original"))
    per_device = device_flags(rows, {"saved": F.lit(True), "changed": changed})
    totals = flag_totals(per_device, ["saved", "changed"]).select(
        "period", F.col("saved_users").alias("total_users"), F.col("changed_users").alias("with_change")
    )
    grid = period_frame(spark, periods).select("period")
    return grid.join(totals, "period", "left").fillna(0, subset=["total_users", "with_change"])


def change_kind(desc: Column, orig: Column) -> Column:
    """missing / same / blank_only / case_only / changed, the first that applies."""
    return (
        F.when(desc.isNull() | orig.isNull(), F.lit("missing"))
        .when(desc == orig, F.lit("same"))
        .when(F.trim(desc) == F.trim(orig), F.lit("blank_only"))
        .when(F.lower(desc) == F.lower(orig), F.lit("case_only"))
        .otherwise(F.lit("changed"))
    )


def description_change_kinds(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    rows = description_values(in_periods(ev, periods, spec.names("save_description")))
    return rows.withColumn("kind", change_kind(F.col("description"), F.col("original"))).groupBy("period", "kind").agg(
        *measures()
    )


def exit_distribution(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    return event_counts(ev, periods, spec.names("use", "back"))


def role_users(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period], roles: list[str]) -> DataFrame:
    """(period, role, event_name, users) for every period and role, zeros included."""
    names = spec.names(*roles)
    role_of = None
    for r in roles:
        cond = F.col("event_name").isin(list(spec.roles.get(r, ())))
        role_of = F.when(cond, F.lit(r)) if role_of is None else role_of.when(cond, F.lit(r))
    rows = in_periods(ev, periods, names).withColumn("role", role_of)
    counts = rows.groupBy("period", "role").agg(F.count_distinct("user_pseudo_id").alias("users"))
    grid_rows = [(p.name, r, ",".join(spec.roles.get(r, ()))) for p in periods for r in roles]
    grid = spark.createDataFrame(grid_rows, "period string, role string, event_name string")
    return grid.join(counts, ["period", "role"], "left").fillna(0, subset=["users"])


def exit_share(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Use and back users per period with their share of the plain sum of both."""
    users = role_users(spark, ev, spec, periods, ["use", "back"])
    total = F.sum("users").over(Window.partitionBy("period"))
    return users.select("period", "event_name", "users", share_up("users", total).alias("share"))


def source_share(
    spark: SparkSession,
    ev: DataFrame,
    spec: FunnelSpec,
    periods: list[Period],
    sources: tuple[str, ...] = HIGHLIGHTED_SOURCES,
) -> DataFrame:
    """Users of the highlighted sources as read from the top five, and their split."""
    top = top_add_sources(ev, spec, periods).select("period", F.col("value").alias("source"), "users")
    grid = spark.createDataFrame([(p.name, s) for p in periods for s in sources], "period string, source string")
    users = grid.join(top, ["period", "source"], "left").fillna(0, subset=["users"])
    total = F.sum("users").over(Window.partitionBy("period"))
    return users.select("period", "source", "users", share_up("users", total).alias("share"))


def feature_adoption(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Manual-trim users as a share of preview-step users."""
    feature, step = spec.names("manual_select"), spec.step_names_of(3)
    rows = in_periods(ev, periods, list(dict.fromkeys(feature + step)))
    per_device = device_flags(rows, {"feature": F.col("event_name").isin(feature), "step": F.col("event_name").isin(step)})
    totals = flag_totals(per_device, ["feature", "step"])
    grid = period_frame(spark, periods).select("period")
    out = grid.join(totals, "period", "left").fillna(0)
    return out.select(
        "period",
        F.col("feature_users"),
        F.col("step_users"),
        share_up("feature_users", "step_users").alias("share"),
    )


def save_frequency(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Devices per period by their number of save-step rows."""
    rows = in_periods(ev, periods, spec.step_names_of(4)).where(F.col("user_pseudo_id").isNotNull())
    per_device = rows.groupBy("period", "user_pseudo_id").agg(F.count(F.lit(1)).alias("saves"))
    return per_device.groupBy("period", "saves").agg(F.count(F.lit(1)).alias("users"))


def source_attribution(ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """Save and paid devices credited to the source of each device's first add click.

    One pass over add, save and paid rows: per (period, device) the earliest
    add row (ties by value, NULL last) is a struct minimum, and save and paid
    are flags, so no join is needed.
    """
    add, save, paid = spec.step_names_of(2), spec.step_names_of(4), spec.names("paid")
    rows = in_periods(ev, periods, list(dict.fromkeys(add + save + paid))).where(F.col("user_pseudo_id").isNotNull())
    value = param_string("from")
    first_add = F.min(
        F.when(F.col("event_name").isin(add), F.struct(F.col("event_timestamp").alias("ts"), value.isNull().alias("null_value"), value.alias("value")))
    )
    per_device = rows.groupBy("period", "user_pseudo_id").agg(
        first_add.alias("first_add"),
        F.max(F.col("event_name").isin(save)).alias("saved"),
        F.max(F.col("event_name").isin(paid)).alias("paid"),
    )
    credited = per_device.where(F.col("first_add").isNotNull()).withColumn("source", unknown_label(F.col("first_add.value")))
    return credited.groupBy("period", "source").agg(
        F.count(F.lit(1)).alias("add_users"),
        F.count_if("saved").alias("save_users"),
        F.count_if("paid").alias("paid_users"),
    )
