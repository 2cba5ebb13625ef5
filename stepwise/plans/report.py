"""The report document: every section for every period in one JSON snapshot.

Sections are computed as DataFrames over small aggregated rows, each folded
into keyed maps with ``map_from_entries``; each section becomes one JSON
text, and the texts are unioned and assembled into one document by a single
aggregation, so no row of events ever reaches the driver and no join is
needed to put the sections side by side.

Layout (``M`` is ``{count, users}``)::

    funnel        {period: {event name | "exit_page": M}}
    step_details  {period: {entry_distribution: {event: M},
                            add_voice_from: {label: M},   # top five, relabelled
                            manual_select: M,
                            save_description: {total_users, with_change},
                            exit_distribution: {event: M}}}
    deep_metrics  {period: {completion: {exposure_users, save_users, rate},
                            save_to_use: {save_users, save_count, use_tts_users,
                                          use_tts_count, user_rate, count_rate},
                            upgrade_conversion: {upgrade_click_users,
                                                 upgrade_and_paid_users, rate}}}
    trends        {"MM-dd": {event: users}}
    update_time   "yyyy-MM-dd HH:mm:ss"
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stepwise.operators import breakdowns as bd
from stepwise.operators import kpis, trends
from stepwise.operators.breakdowns import composite_counts, event_counts
from stepwise.session import stored_table
from stepwise.spec import FunnelSpec, Period

MEASURE = T.StructType([T.StructField("count", T.LongType()), T.StructField("users", T.LongType())])
MEASURE_MAP = T.MapType(T.StringType(), MEASURE)
DOCUMENT = T.StructType(
    [
        T.StructField("funnel", T.MapType(T.StringType(), MEASURE_MAP)),
        T.StructField(
            "step_details",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField("entry_distribution", MEASURE_MAP),
                        T.StructField("add_voice_from", MEASURE_MAP),
                        T.StructField("manual_select", MEASURE),
                        T.StructField(
                            "save_description",
                            T.StructType([T.StructField("total_users", T.LongType()), T.StructField("with_change", T.LongType())]),
                        ),
                        T.StructField("exit_distribution", MEASURE_MAP),
                    ]
                ),
            ),
        ),
        T.StructField(
            "deep_metrics",
            T.MapType(
                T.StringType(),
                T.StructType(
                    [
                        T.StructField(
                            "completion",
                            T.StructType(
                                [T.StructField("exposure_users", T.LongType()), T.StructField("save_users", T.LongType()), T.StructField("rate", T.DoubleType())]
                            ),
                        ),
                        T.StructField(
                            "save_to_use",
                            T.StructType(
                                [
                                    T.StructField("save_users", T.LongType()),
                                    T.StructField("save_count", T.LongType()),
                                    T.StructField("use_tts_users", T.LongType()),
                                    T.StructField("use_tts_count", T.LongType()),
                                    T.StructField("user_rate", T.DoubleType()),
                                    T.StructField("count_rate", T.DoubleType()),
                                ]
                            ),
                        ),
                        T.StructField(
                            "upgrade_conversion",
                            T.StructType(
                                [
                                    T.StructField("upgrade_click_users", T.LongType()),
                                    T.StructField("upgrade_and_paid_users", T.LongType()),
                                    T.StructField("rate", T.DoubleType()),
                                ]
                            ),
                        ),
                    ]
                ),
            ),
        ),
        T.StructField("trends", T.MapType(T.StringType(), T.MapType(T.StringType(), T.LongType()))),
        T.StructField("update_time", T.StringType()),
    ]
)

EXIT_KEY = "exit_page"


def measure() -> Column:
    return F.struct(F.col("events").alias("count"), F.col("users").alias("users"))


def keyed(key: Column, value: Column) -> Column:
    """Rows -> one map, keys sorted so the document is stable."""
    entries = F.collect_list(F.struct(key.alias("k"), value.alias("v")))
    by_key = F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    return F.map_from_entries(by_key)


def by_period(df: DataFrame, value: Column, name: str) -> DataFrame:
    return df.groupBy("period").agg(value.alias(name))


def section(df: DataFrame, value: str, name: str) -> DataFrame:
    """(period, value) rows -> one row (name, json) holding ``{period: value}``."""
    return df.agg(keyed(F.col("period"), F.col(value)).alias("m")).select(
        F.lit(name).alias("section"), F.to_json("m").alias("json")
    )


def funnel_section(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    names = spec.step_names(4) + spec.names("use", "back")
    per_event = event_counts(ev, periods, names).select("period", F.col("event_name").alias("k"), measure().alias("v"))
    exits = composite_counts(spark, ev, periods, spec.names("use", "back")).select(
        "period", F.lit(EXIT_KEY).alias("k"), measure().alias("v")
    )
    rows = per_event.unionByName(exits)
    return by_period(rows, keyed(F.col("k"), F.col("v")), "funnel")


def details_section(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    entry = bd.entry_distribution(ev, spec, periods).groupBy("period").agg(
        keyed(F.col("event_name"), measure()).alias("entry_distribution")
    )
    top = bd.top_add_sources(ev, spec, periods)
    # Relabelling after the top-five cut can give two groups one label; as
    # in the stored report, the lower-ranked group's counts win.
    labelled = top.groupBy("period", "label").agg(F.max_by(measure(), F.col("rank")).alias("m"))
    sources = labelled.groupBy("period").agg(keyed(F.col("label"), F.col("m")).alias("add_voice_from"))
    manual = bd.role_usage(spark, ev, spec, periods, "manual_select").select("period", measure().alias("manual_select"))
    desc = bd.description_edits(spark, ev, spec, periods).select(
        "period", F.struct("total_users", "with_change").alias("save_description")
    )
    exits = bd.exit_distribution(ev, spec, periods).groupBy("period").agg(
        keyed(F.col("event_name"), measure()).alias("exit_distribution")
    )
    empty = F.create_map().cast(MEASURE_MAP)
    out = (
        manual.join(desc, "period")
        .join(entry, "period", "left")
        .join(sources, "period", "left")
        .join(exits, "period", "left")
    )
    return out.select(
        "period",
        F.struct(
            F.coalesce("entry_distribution", empty).alias("entry_distribution"),
            F.coalesce("add_voice_from", empty).alias("add_voice_from"),
            "manual_select",
            "save_description",
            F.coalesce("exit_distribution", empty).alias("exit_distribution"),
        ).alias("step_details"),
    )


def metrics_section(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    s = kpis.kpi_summary(spark, ev, spec, periods)
    return s.select(
        "period",
        F.struct(
            F.struct("exposure_users", "save_users", F.col("completion_rate").alias("rate")).alias("completion"),
            F.struct(
                "save_users",
                F.col("save_events").alias("save_count"),
                F.col("use_users").alias("use_tts_users"),
                F.col("use_events").alias("use_tts_count"),
                "user_rate",
                "count_rate",
            ).alias("save_to_use"),
            F.struct(
                "upgrade_click_users", "upgrade_and_paid_users", F.col("upgrade_rate").alias("rate")
            ).alias("upgrade_conversion"),
        ).alias("deep_metrics"),
    )


def trends_section(ev: DataFrame, spec: FunnelSpec, as_of: dt.date) -> DataFrame:
    rows = trends.trend(ev, spec, as_of)
    # Labels are month-day only; should two days share one, the later day wins.
    per_day = rows.groupBy("event_day", "label").agg(keyed(F.col("event_name"), F.col("users")).alias("m"))
    latest = per_day.groupBy("label").agg(F.max_by("m", "event_day").alias("m"))
    return latest.agg(keyed(F.col("label"), F.col("m")).alias("m")).select(
        F.lit("trends").alias("section"), F.to_json("m").alias("json")
    )


def build_report(
    spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period], as_of: dt.date, run_ts: dt.datetime
) -> DataFrame:
    """One row, one column ``document``: the whole report as JSON text."""
    parts = [
        section(funnel_section(spark, ev, spec, periods), "funnel", "funnel"),
        section(details_section(spark, ev, spec, periods), "step_details", "step_details"),
        section(metrics_section(spark, ev, spec, periods), "deep_metrics", "deep_metrics"),
        trends_section(ev, spec, as_of),
    ]
    stamp = spark.createDataFrame([(run_ts,)], "ts timestamp_ntz").select(
        F.lit("update_time").alias("section"), F.concat(F.lit('"'), F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit('"')).alias("json")
    )
    allparts = parts[0]
    for p in parts[1:] + [stamp]:
        allparts = allparts.unionByName(p)
    order = F.array(*[F.lit(n) for n in ("funnel", "step_details", "deep_metrics", "trends", "update_time")])
    entries = F.collect_list(F.struct(F.array_position(order, F.col("section")).alias("o"), "section", "json"))
    text = F.concat(
        F.lit("{"),
        F.array_join(F.transform(F.array_sort(entries), lambda e: F.concat(F.lit('"'), e["section"], F.lit('":'), e["json"])), ","),
        F.lit("}"),
    )
    return allparts.agg(text.alias("document"))


def write_snapshot(report: DataFrame, path: str) -> None:
    """Add the document to ``path`` as one UTF-8 JSON text file in a folder of its own.

    Readers take the newest complete one, so a failed run leaves the last good
    report in place.
    """
    report.coalesce(1).write.text(f"{path}/run={time.time_ns()}")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest document with its declared schema; none at all, an empty or a malformed one raises.

    Only the newest run's file is read. Runs that failed have none.
    """
    files = spark.read.text(path).inputFiles()
    newest = max(files, default=path)
    docs = spark.read.schema(DOCUMENT).option("mode", "FAILFAST").json(newest).agg(F.first(F.struct(*DOCUMENT.names)).alias("d"))
    return docs.select(F.when(F.col("d").isNull(), F.raise_error(F.lit("no snapshot document"))).otherwise(F.col("d")).alias("d")).select("d.*")


def funnel_rows(doc: DataFrame, period: str | None = None) -> DataFrame:
    """The funnel section as rows (period, event_key, count, users); a missing section or period raises."""
    funnel = F.when(F.col("funnel").isNull(), F.raise_error(F.lit("snapshot has no funnel section"))).otherwise(F.col("funnel"))
    if period is not None:
        missing = F.raise_error(F.lit(f"snapshot has no period {period}"))
        funnel = F.when(~F.map_contains_key(funnel, period), missing).otherwise(F.map_filter(funnel, lambda k, _: k == period))
    rows = doc.select(F.explode(funnel).alias("period", "events")).select("period", F.explode("events").alias("event_key", "m"))
    return rows.select("period", "event_key", F.col("m.count").alias("count"), F.col("m.users").alias("users"))


REPORT_PARAMS = ("from", "description", "original_description")


def report_input(ev: DataFrame, spec: FunnelSpec, periods: list[Period], as_of: dt.date, trend_days: int = 14) -> DataFrame:
    """The rows and columns every section reads: tracked events of the report's shards.

    They are read from the export once and stored, so every section works on this
    much smaller table, and a lost executor costs no second scan of the export.
    Parameters are cut to the keys the report reads; filtering the array
    keeps element order, so the first value of each key is unchanged.
    """
    from stepwise.operators.periods import shard_between

    lo = min([p.lo for p in periods] + [as_of - dt.timedelta(days=trend_days)])
    hi = max([p.hi for p in periods] + [as_of - dt.timedelta(days=1)])
    keys = F.array(*[F.lit(k) for k in REPORT_PARAMS])
    rows = ev.where(shard_between(lo, hi) & F.col("event_name").isin(list(spec.tracked))).select(
        "shard_day",
        "event_date",
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        F.filter("event_params", lambda p: F.array_contains(keys, p["key"])).alias("event_params"),
    )
    return stored_table(ev.sparkSession, rows, "report-events")
