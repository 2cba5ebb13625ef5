"""Every figure of the report page as the text that readers see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.functions.display import format_count, format_percent
from stepwise.operators import breakdowns as bd
from stepwise.operators import funnel, kpis
from stepwise.spec import FunnelSpec, Period


def share_text(share: str, whole: Column | str) -> Column:
    """A share with one decimal; ``0%`` where there is nothing to take a share of."""
    text = F.replace(format_percent(share), F.lit(","), F.lit(""))
    return F.when((F.col(whole) if isinstance(whole, str) else whole) > 0, text).otherwise(F.lit("0%"))


def rate_text(rate: str) -> Column:
    """A KPI rate with as many of its two decimals as it needs."""
    digits = F.replace(F.format_number(F.col(rate), 2), F.lit(","), F.lit(""))
    return F.concat(F.regexp_replace(digits, r"\.?0+$", ""), F.lit("%"))


def figures(rows: DataFrame, report: str, item: Column, values: dict[str, Column]) -> DataFrame:
    """One row for each of ``values`` (text by measure) of each row."""
    texts = F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in values.items()])
    return rows.select("period", F.lit(report).alias("report"), item.alias("item"), F.explode(texts).alias("v")).select("period", "report", "item", "v.*")


def display_values(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, periods: list[Period]) -> DataFrame:
    """(period, report, item, measure, value): 36 texts for each period, whatever its events."""
    steps = Window.partitionBy("period").orderBy("step_no")
    conversion = funnel.conversion(spark, ev, spec, periods).withColumns({"before": F.lag("users").over(steps), "first": F.first("users").over(steps)})
    step_rate = F.when(F.col("before").isNull(), F.lit("100%")).otherwise(share_text("step_rate", "before"))
    counts = {m: format_count(m) for m in ("users", "events")}
    out = figures(conversion, "funnel_conversion", F.col("step"), counts | {"step_rate": step_rate, "overall_rate": share_text("overall_rate", "first")})

    whole = F.sum("users").over(Window.partitionBy("period"))
    sources = bd.source_share(spark, ev, spec, periods).withColumn("whole", whole)
    exits = bd.exit_share(spark, ev, spec, periods).withColumn("whole", whole)
    used = F.when(F.col("event_name") == ",".join(spec.roles.get("use", ())), F.lit("use")).otherwise(F.lit("back"))
    shares = {"users": format_count("users"), "share": share_text("share", "whole")}
    out = out.unionByName(figures(sources, "source_share", F.col("source"), shares)).unionByName(figures(exits, "exit_share", used, shares))

    manual = bd.feature_adoption(spark, ev, spec, periods)
    adoption = {"feature_users": format_count("feature_users"), "share": share_text("share", "step_users")}
    summary = kpis.kpi_summary(spark, ev, spec, periods)
    totals = {m: format_count(m) for m in ("exposure_users", "save_users", "use_users", "upgrade_click_users")}
    rates = {m: rate_text(m) for m in ("completion_rate", "user_rate")}
    return out.unionByName(figures(manual, "manual_select_adoption", F.lit(""), adoption)).unionByName(figures(summary, "kpi_summary", F.lit(""), totals | rates))
