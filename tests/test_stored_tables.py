"""Stored tables that are updated: device profiles, erased accounts, the report from one scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.plans.report import read_snapshot, report_input, write_snapshot
from stepwise.sources import erasure, profiles, tables
from tests.compare import assert_same, rows_of_spark
from tests.test_plans import plan


@pytest.fixture()
def events(spark, sf001):
    return tables.app_events(spark, sf001)


def test_profiles_do_not_depend_on_how_shards_arrive(spark, sf001, events, scratch):
    """Late, repeated and corrected shards, and an update that fails half-way."""
    spec = jobs.funnel_spec(spark, sf001)
    path = f"{scratch}/store"
    profiles.create_profiles(spark, spec, path)
    assert profiles.read_profiles(spark, path).isEmpty()
    days = [r[0] for r in events.select("shard_day").distinct().orderBy("shard_day").collect()]
    late, wrong = days[3], days[5]
    profiles.update_profiles(spark, events.where(F.col("shard_day") != late), spec, path)
    profiles.update_profiles(spark, events.where(F.col("shard_day") == late), spec, path)
    profiles.update_profiles(spark, events.where(F.col("shard_day") == late), spec, path)
    shown = rows_of_spark(profiles.read_profiles(spark, path))
    whole = rows_of_spark(jobs.device_profile_upkeep(spark, sf001))
    assert_same(shown, whole)

    # The shard is exported again without some devices and with other platforms, then as it was.
    again = events.where((F.col("shard_day") == wrong) & (F.crc32("user_pseudo_id") % 2 == 0)).withColumn("platform", F.lit("TV"))
    profiles.update_profiles(spark, again, spec, path)
    fixed = events.where(F.col("shard_day") != wrong).unionByName(again)
    assert_same(rows_of_spark(profiles.read_profiles(spark, path)), rows_of_spark(profiles.merged(profiles.shard_parts(fixed, spec)).select(
        "user_pseudo_id", "first_ts", "last_ts", "events", F.size("days").alias("active_days"), "deepest_step", *[F.col(f"{c}.value") for c in profiles.LATEST])))
    before = rows_of_spark(profiles.read_profiles(spark, path))
    with pytest.raises(Exception, match="made to fail"):
        profiles.update_profiles(spark, events.withColumn("event_name", F.raise_error(F.lit("made to fail")).cast("string")), spec, path)
    assert rows_of_spark(profiles.read_profiles(spark, path)) == before
    profiles.update_profiles(spark, events.where(F.col("shard_day") == wrong), spec, path)
    assert_same(rows_of_spark(profiles.read_profiles(spark, path)), whole)


def test_erasure_removes_accounts_and_their_devices_everywhere(spark, sf001, scratch):
    ev, users = tables.app_events(spark, sf001), tables.app_users(spark, sf001)
    listed = [r[0] for r in users.where("user_id IS NOT NULL").select("user_id").distinct().orderBy("user_id").limit(4).collect()] + ["nobody"]
    accounts = spark.createDataFrame([(a,) for a in [*listed, None]], "user_id string")
    report = {r["table_name"]: r for r in erasure.erase_accounts(spark, sf001, accounts, scratch).collect()}

    links = {(r[0], r[1]) for t in (ev, users) for r in t.select("user_id", "user_pseudo_id").distinct().collect()}
    devices = {device for account, device in links if account in listed and device}
    new = erasure.current_tables(spark, scratch)
    for name in erasure.TABLES:
        old = tables.read_table(spark, sf001, name)
        rows = erasure.hit_devices(old) if name == "raw_hits" else old
        gone = F.coalesce(F.col("user_pseudo_id").isin(devices), F.lit(False))
        if "user_id" in old.columns:
            gone = gone | F.coalesce(F.col("user_id").isin(listed), F.lit(False))
        assert_same(rows_of_spark(tables.read_table(spark, new, name)), rows_of_spark(rows.where(~gone).select(*old.columns)))
        assert (report[name]["rows_before"], report[name]["rows_removed"]) == (old.count(), rows.where(gone).count())
    assert report["app_events"]["rows_removed"] > 0 and report["raw_hits"]["rows_unreadable"] > 0
    again = erasure.erase_accounts(spark, new, accounts, scratch).collect()
    assert [r["rows_removed"] for r in again] == [0, 0, 0, 0]
    last = erasure.current_tables(spark, scratch)
    with pytest.raises(Exception, match="made to fail"):
        erasure.erase_accounts(spark, new, accounts.withColumn("user_id", F.raise_error(F.lit("made to fail")).cast("string")), scratch)
    assert erasure.current_tables(spark, scratch) == last


def test_bodies_that_close_the_array_themselves_are_not_json(spark):
    """Made-up hit bodies."""
    from stepwise.streaming.hits import parse_hits

    good = '{"client_event_id": "e", "event_name": "n", "event_timestamp_us": 1700000000000000}'
    bodies = [good, good + ',"end"]', good + ',"end"] x', good + " ", "[" + good, good + "]", "", "null", good + good]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "hit_id long, body string")
    rows = rows.withColumns({"received_ts": F.lit(None).cast("timestamp_ntz"), "stream_id": F.lit("s")})
    found = [r["reason"] for r in parse_hits(rows).orderBy("hit_id").collect()]
    assert found == [None, "not_json", "not_json", None, "not_json", "not_json", "not_json", "not_object", "not_json"]


def test_report_reads_the_export_once(spark, sf001):
    c = jobs.context(spark, sf001)
    stored = report_input(c.events, c.spec, c.periods, c.as_of)
    export = os.path.join(sf001, "app_events.parquet")
    assert not any(export in f for f in stored.inputFiles())
    for job in (jobs.dashboard_report, jobs.report_display_values):
        assert "app_events.parquet" not in plan(job(spark, sf001))


def test_empty_newest_report_is_an_error(spark, scratch):
    write_snapshot(spark.createDataFrame([('{"update_time": "old"}',)], "document string"), scratch)
    write_snapshot(spark.createDataFrame([], "document string"), scratch)
    with pytest.raises(Exception, match="no snapshot document"):
        read_snapshot(spark, scratch).collect()


def percent(value: float) -> str:
    return f"{value:.1f}%"


@pytest.mark.parametrize("as_of", [None, dt.date(2020, 1, 1)])
def test_display_values_are_the_figures_of_their_queries(spark, sf001, as_of):
    """Also for a date without any events."""
    found = {(r["period"], r["report"], r["item"], r["measure"]): r["value"] for r in jobs.report_display_values(spark, sf001, as_of).collect()}
    assert len(found) == 36 * 3
    want, users = {}, {}
    for r in jobs.funnel_conversion(spark, sf001, as_of).orderBy("step_no").collect():
        before, first = users.get((r.period, r.step_no - 1)), users.setdefault((r.period, 1), r.users)
        users[r.period, r.step_no] = r.users
        step_rate = "100%" if r.step_no == 1 else percent(r.step_rate) if before else "0%"
        texts = {"users": f"{r.users:,}", "events": f"{r.events:,}", "step_rate": step_rate, "overall_rate": percent(r.overall_rate) if first else "0%"}
        want |= {(r.period, "funnel_conversion", r.step, m): v for m, v in texts.items()}
    for job, item in ((jobs.source_share, "source"), (jobs.exit_share, "event_name")):
        rows = job(spark, sf001, as_of).collect()
        for r in rows:
            whole = sum(x.users for x in rows if x.period == r.period)
            name = r[item]
            if item == "event_name":
                name = "use" if name in jobs.funnel_spec(spark, sf001).roles["use"] else "back"
            want |= {(r.period, job.__name__, name, "users"): f"{r.users:,}", (r.period, job.__name__, name, "share"): percent(r.share) if whole else "0%"}
    for r in jobs.manual_select_adoption(spark, sf001, as_of).collect():
        want |= {(r[0], "manual_select_adoption", "", "feature_users"): f"{r[1]:,}", (r[0], "manual_select_adoption", "", "share"): percent(r["share"]) if r[2] else "0%"}
    for r in jobs.kpi_summary(spark, sf001, as_of).collect():
        want |= {(r.period, "kpi_summary", "", m): f"{r[m]:,}" for m in ("exposure_users", "save_users", "use_users", "upgrade_click_users")}
        want |= {(r.period, "kpi_summary", "", m): f"{r[m]:.2f}".rstrip("0").rstrip(".") + "%" for m in ("completion_rate", "user_rate")}
    assert found == want
