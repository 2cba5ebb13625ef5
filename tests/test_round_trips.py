"""Writers and readers: ingest, snapshot documents and restartable streams."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.plans.report import funnel_rows, read_snapshot, write_snapshot
from stepwise.sources import tables
from stepwise.sources.shards import ingest_shards, read_ingested, read_quarantine
from stepwise.streaming import counters, hits
from tests.compare import rows_of_spark


def test_ingest_round_trip_and_replace(spark, sf001, scratch):
    raw = tables.app_events(spark, sf001)
    target, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    ingest_shards(raw, target, quarantine)
    loaded = read_ingested(spark, target)
    assert loaded.count() == raw.count()
    back = loaded.select(
        F.date_format("shard_date", "yyyyMMdd").alias("shard_day"),
        F.date_format("event_day", "yyyyMMdd").alias("event_date"),
        *[c for c in raw.columns if c not in ("shard_day", "event_date")],
    )
    assert rows_of_spark(back) == rows_of_spark(raw)
    # Loading one shard again replaces that partition and leaves the others.
    one = raw.where(F.col("shard_day") == "20270101")
    ingest_shards(one.limit(3), target, quarantine)
    again = read_ingested(spark, target)
    assert again.where(F.col("shard_date") == dt.date(2027, 1, 1)).count() == 3
    assert again.where(F.col("shard_date") != dt.date(2027, 1, 1)).count() == raw.where(F.col("shard_day") != "20270101").count()
    assert not glob.glob(os.path.join(target, "_temporary"))


def test_ingest_quarantines_bad_dates(spark, sf001, scratch):
    raw = tables.app_events(spark, sf001).limit(5)
    # Made-up malformed keys for the test.
    bad = raw.withColumn("shard_day", F.lit("2027-01-0")).unionByName(raw.withColumn("event_date", F.lit("20271399")))
    target, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    ingest_shards(raw.unionByName(bad), target, quarantine)
    assert read_ingested(spark, target).count() == 5
    reasons = {r["reason"]: r["n"] for r in spark.read.parquet(quarantine).groupBy("reason").agg(F.count("*").alias("n")).collect()}
    assert reasons == {"bad_shard_day": 5, "bad_event_date": 5}


def test_shards_loaded_again_replace_rows_and_quarantine(spark, sf001, scratch):
    """One shard comes back with bad rows only, one (bad before) comes back clean; the bad dates are made up."""
    raw = tables.app_events(spark, sf001)
    one, two = (raw.where(F.col("shard_day") == d).limit(4) for d in ("20270101", "20270102"))
    target, quarantine = os.path.join(scratch, "events"), os.path.join(scratch, "quarantine")
    ingest_shards(one.unionByName(two.withColumn("event_date", F.lit("x"))), target, quarantine)
    ingest_shards(one.withColumn("event_date", F.lit("x")).unionByName(two), target, quarantine)
    assert {r.shard_date for r in read_ingested(spark, target).collect()} == {dt.date(2027, 1, 2)}
    assert [r.shard_day for r in read_quarantine(spark, target, quarantine).collect()] == ["20270101"] * 4


def test_failed_refresh_keeps_the_last_report(spark, sf001, scratch):
    path = os.path.join(scratch, "report")
    write_snapshot(spark.createDataFrame([('{"update_time": "old", "funnel": {"d1": {}}}',)], "document string"), path)
    with pytest.raises(Exception):
        write_snapshot(spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("string").alias("document")), path)
    assert read_snapshot(spark, path).first().update_time == "old"
    write_snapshot(spark.createDataFrame([('{"update_time": "new", "funnel": {"d1": {}}}',)], "document string"), path)
    assert read_snapshot(spark, path).first().update_time == "new"
    with pytest.raises(Exception, match="no period d9"):
        funnel_rows(read_snapshot(spark, path), "d9").collect()
    nothing = os.path.join(scratch, "nothing")
    os.makedirs(nothing)
    open(os.path.join(nothing, "part-0.json"), "w").close()
    with pytest.raises(Exception, match="no snapshot"):
        read_snapshot(spark, nothing).collect()


def test_hit_bodies_are_one_whole_object(spark):
    """All bodies are made up for the test."""
    good = '{"client_event_id":"a","event_name":"n","event_timestamp_us":1800000000000000}'
    bodies = {good: None, good + "\n": None, "\t" + good + " \t": None, good[:-1] + ',"platform":"x","platform":"y"}': None}
    bodies |= {good + good: "not_json", good + " }": "not_json", "[1] x": "not_json", good + ",1": "not_json", good + ',"end"': "not_json", "": "not_json"}
    bodies |= {"null": "not_object", "[]": "not_object", "{}": "no_client_event_id", good[:-1]: "not_json"}
    rows = spark.createDataFrame([(i, None, "s", b) for i, b in enumerate(bodies)], "hit_id long, received_ts timestamp_ntz, stream_id string, body string")
    got = {r.hit_id: r.reason for r in hits.parse_hits(rows).collect()}
    assert got == dict(enumerate(bodies.values()))


def test_snapshot_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "report")
    write_snapshot(jobs.dashboard_report(spark, sf001), path)
    doc = read_snapshot(spark, path)
    rows = {(r["period"], r["event_key"]): (r["count"], r["users"]) for r in funnel_rows(doc).collect()}
    exits = {r["period"]: (r["events"], r["users"]) for r in jobs.composite_step_counts(spark, sf001).collect()}
    for p, m in exits.items():
        assert rows[(p, "exit_page")] == m
    for r in jobs.event_counts_by_name(spark, sf001).collect():
        if (r["period"], r["event_name"]) in rows:
            assert rows[(r["period"], r["event_name"])] == (r["events"], r["users"])
    kpis = {r["period"]: r for r in jobs.kpi_summary(spark, sf001).collect()}
    deep = doc.select(F.explode("deep_metrics")).collect()
    for r in deep:
        assert r["value"]["completion"]["rate"] == kpis[r["key"]]["completion_rate"]


def test_snapshot_errors(spark, scratch):
    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    # A deliberately truncated document, made up for the test.
    with open(os.path.join(bad, "part-0.json"), "w") as f:
        f.write('{"funnel": {"d1": {"x": {"count": 1')
    with pytest.raises(Exception):
        funnel_rows(read_snapshot(spark, bad)).collect()
    empty = os.path.join(scratch, "nofunnel")
    os.makedirs(empty)
    with open(os.path.join(empty, "part-0.json"), "w") as f:
        f.write('{"update_time": "2027-01-10 00:00:00"}')
    with pytest.raises(Exception):
        funnel_rows(read_snapshot(spark, empty)).collect()


def test_hit_stream_resumes_without_loss_or_repeats(spark, sf001, scratch):
    src = os.path.join(scratch, "hits")
    raw = tables.raw_hits(spark, sf001)
    # Split the hits into several files by arrival order, as a landing folder would hold them.
    ordered = raw.withColumn("part", F.ntile(4).over(Window.orderBy("received_ts", "hit_id")))
    for k in range(1, 5):
        ordered.where(F.col("part") == k).drop("part").coalesce(1).write.parquet(os.path.join(src, f"f{k}"))
    files = sorted(glob.glob(os.path.join(src, "f*", "*.parquet")))
    landing = os.path.join(scratch, "landing")
    for i, f in enumerate(files):
        os.makedirs(landing, exist_ok=True)
        os.link(f, os.path.join(landing, f"{i:03d}.parquet"))
        if i == 1:
            break
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = hits.start_hits_stream(spark, landing, out, ck, files_per_batch=1)
    q.awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, os.path.join(landing, f"{i:03d}.parquet"))
    q = hits.start_hits_stream(spark, landing, out, ck, files_per_batch=1)
    q.awaitTermination()
    got = hits.final_valid_events(spark, out)
    want = hits.earliest_per_event(hits.valid_hits(hits.parse_hits(raw))).select(*hits.VALID_COLUMNS)
    assert rows_of_spark(got) == rows_of_spark(want)
    assert hits.final_quarantine(spark, out).count() == hits.quarantine(hits.parse_hits(raw)).count()


def test_step_count_stream_equals_batch(spark, sf001, scratch):
    spec = jobs.funnel_spec(spark, sf001)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    q = counters.start_step_counts(counters.event_stream(spark, tables.table_path(sf001, "app_events")), spec, out, ck)
    q.awaitTermination()
    got = counters.final_step_counts(spark, out, spec)
    want = jobs.daily_funnel_series(spark, sf001).where("events > 0")
    assert rows_of_spark(got.select("event_day", "step_no", "step", "events", "users")) == rows_of_spark(want)


def test_partitioned_export_is_pruned_and_equal(spark, sf01, scratch):
    """The export laid out as shard_day=YYYYMMDD folders: shards are pruned, results unchanged."""
    import contextlib
    import io
    import shutil

    raw = tables.app_events(spark, sf01)
    raw.write.partitionBy("shard_day").parquet(os.path.join(scratch, "app_events.parquet"))
    for name in ("event_roles", "report_periods"):
        shutil.copy(tables.table_path(sf01, name), os.path.join(scratch, f"{name}.parquet"))
    as_of = dt.date(2027, 1, 10)
    df = jobs.funnel_conversion(spark, scratch, as_of)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    assert "PartitionFilters: [isnotnull(shard_day" in buf.getvalue()
    assert rows_of_spark(df) == rows_of_spark(jobs.funnel_conversion(spark, sf01, as_of))


def test_report_date_from_partition_folders(spark, sf001, scratch):
    raw = tables.app_events(spark, sf001)
    raw.write.partitionBy("shard_day").parquet(os.path.join(scratch, "app_events.parquet"))
    assert jobs.newest_shard(spark, scratch) == jobs.newest_shard(spark, sf001) == dt.date(2027, 1, 10)
