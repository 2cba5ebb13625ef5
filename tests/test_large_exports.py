"""Queries that large exports must not strain: what their tasks hold in memory, and that rows stay right."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.operators import quality, trends
from stepwise.sources.tables import APP_EVENTS, APP_USERS, app_events
from stepwise.spec import FunnelSpec
from tests.test_plans import plan

AT = dt.datetime(2026, 1, 2, 12)


def events(spark, rows):
    """An export of (event_date, event_name, device, value, parameters) rows made up for a test."""
    full = [("20260102", day, AT, name, device, None, "IOS", "1", "US", params, value) for day, name, device, value, params in rows]
    return spark.createDataFrame(full, APP_EVENTS)


def operators(text: str) -> list[str]:
    """Names of a formatted plan's operators, inputs first."""
    return re.findall(r"^\(\d+\) (\w+)", text, re.M)


def params(*pairs):
    return [(key, (None, None, number)) for key, number in pairs]


def repeated(spark):
    a, b = params(("x", 0.0)), params(("x", 1.0))
    rows = [("20260102", "e", "u1", 0.0, a), ("20260102", "e", "u1", -0.0, a), ("20260102", "e", "u1", 0.0, b), ("20260102", "e", None, None, None)]
    return events(spark, rows + rows[3:]).repartition(3)


def test_repeats_are_grouped_once_after_one_shuffle(spark, sf001):
    found = sorted((r["user_pseudo_id"] or "", r["copies"]) for r in quality.dedupe_rows(repeated(spark)).collect())
    assert found == [("", 2), ("u1", 1), ("u1", 2)]
    names = operators(plan(quality.dedupe_rows(app_events(spark, sf001))))
    assert names.count("Exchange") == 1 and names.index("Exchange") < names.index("HashAggregate")


def test_quality_report_holds_no_input_split_in_memory(spark, sf001):
    report = quality.quality_report(repeated(spark)).first()
    assert (report["rows"], report["repeated_rows"], report["null_user_rows"], report["no_session_rows"]) == (5, 2, 2, 5)
    names = operators(plan(quality.quality_report(app_events(spark, sf001))))
    assert names.count("Exchange") == 2 and names.index("Exchange") < names.index("HashAggregate")


def test_quality_report_moves_digests_not_rows(spark, sf001):
    text = plan(quality.quality_report(app_events(spark, sf001)))
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)$", text, re.M)
    assert len(moved) == 2 and not any("event_params" in columns for columns in moved)


def test_quality_report_tells_rows_apart_as_grouping_does(spark):
    zero = [("x", (zero, None, 1.0)) for zero in ('"double_value":-0.0}', '"double_value":0.0}', "null", None)]
    arrays = [None, [], [None], [(None, None)], [("x", None)], [("x", (None, None, None))], params(("x", 0.0)), params(("x", -0.0)), *([z] for z in zero)]
    ev = events(spark, [("20260102", "e", "u1", value, a) for a in arrays for value in (None, 0.0, -0.0, float("nan"), float("nan"))])
    late = ev.withColumn("event_timestamp", F.col("event_timestamp") + F.expr("INTERVAL 1 MICROSECOND"))
    both = ev.unionByName(late)
    groups = quality.dedupe_rows(both).count()
    report = quality.quality_report(both).first()
    assert (report["rows"], report["repeated_rows"]) == (120, 120 - groups) and groups == 2 * 11 * 3


def test_rolling_users_copy_no_row_to_each_window(spark):
    spec = FunnelSpec({}, ((1, "see", ("see",)), (2, "save", ("save",))))
    seen = [("see", "a", 1), ("see", "a", 1), ("see", "a", 3), ("see", "b", 4), ("see", "a", 12), ("save", "a", 8), ("see", None, 9), ("other", "c", 14)]
    rolling = trends.rolling_step_users(events(spark, [(f"202601{day:02}", name, device, None, None) for name, device, day in seen]), spec, 7)
    expected = {
        (dt.date(2026, 1, day), no): len({u for n, u, d in seen if n == name and u and day - 6 <= d <= day})
        for day in range(1, 15)
        for no, name in ((1, "see"), (2, "save"))
    }
    rows = rolling.collect()
    assert len(rows) == len(expected) and {(r["event_day"], r["step_no"]): r["users"] for r in rows} == expected
    assert set(re.findall(r"explode\(sequence\((\w+)#", plan(rolling))) == {"lo"}


def test_profiles_join_without_sorting_events(spark):
    ev = events(spark, [("20260102", "e", device, None, None) for device in ["busy"] * 50 + ["u1", "unknown", None]])
    users = spark.createDataFrame([("busy", "A", AT, None, None, "pro", None), ("u1", None, AT, None, None, "free", None)], APP_USERS)
    joined = quality.with_user_profile(ev, users)
    found = Counter((r["user_pseudo_id"], r["plan"], r["account_id"]) for r in joined.collect())
    assert found == {("busy", "pro", "A"): 50, ("u1", "free", None): 1, ("unknown", None, None): 1, (None, None, None): 1}
    names = operators(plan(joined))
    assert "ShuffledHashJoin" in names and "Sort" not in names


def test_upgrade_scores_read_stored_examples(spark, sf001):
    text = plan(jobs.upgrade_propensity_model(spark, sf001))
    assert "click-features" in text and "app_events" not in text
