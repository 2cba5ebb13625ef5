"""Plan shape: filters reach the scan, no Python runs per row, one scan for all periods."""

from __future__ import annotations

import contextlib
import datetime as dt
import inspect
import io
import re

import pytest
from pyspark.sql import functions as F

from stepwise import jobs
from stepwise.functions.display import format_count, format_day_key, format_percent, lookup_or_zero
from stepwise.operators.funnel import step_counts
from stepwise.spec import Period

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
BATCH_JOBS = [
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and name not in {"context", "newest_shard", "funnel_spec", "report_periods", "test_devices", "ingest_event_shards",
                     "refresh_dashboard_report", "read_report_snapshot", "parse_raw_hits_stream", "stream_step_counts",
                     "stream_exposure_windows", "identity_components", "person_funnel_counts", "erase_accounts"}
    and inspect.isfunction(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == "stepwise.jobs"
]


def plan(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_filters_reach_the_scan(spark, sf001):
    text = plan(jobs.funnel_conversion(spark, sf001, dt.date(2027, 1, 10)))
    assert "PushedFilters: [IsNotNull(shard_day), GreaterThanOrEqual(shard_day,20270103), LessThanOrEqual(shard_day,20270109), In(event_name" in text
    assert "ReadSchema: struct<shard_day:string,event_name:string,user_pseudo_id:string>" in text


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plans(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_one_scan_whatever_the_number_of_periods(spark, sf001):
    c = jobs.context(spark, sf001, dt.date(2027, 1, 10))
    one = [Period("d1", 1, dt.date(2027, 1, 9), dt.date(2027, 1, 9))]
    many = one + [Period(f"p{k}", k, dt.date(2027, 1, 10) - dt.timedelta(days=k), dt.date(2027, 1, 9)) for k in range(2, 40)]
    for periods in (one, c.periods, many):
        scans = re.findall(r"^\(\d+\) Scan parquet", plan(step_counts(spark, c.events, c.spec, periods)), re.M)
        assert len(scans) == 1


def test_display_helpers(spark):
    row = spark.createDataFrame([(1234567, 12.3, {"a": 3})], "n long, p double, m map<string,long>").select(
        format_count("n").alias("n"),
        format_percent("p").alias("p"),
        lookup_or_zero("m", "a").alias("a"),
        lookup_or_zero("m", "b").alias("b"),
        format_day_key(F.lit(dt.date(2027, 1, 9))).alias("d"),
    ).first()
    assert tuple(row) == ("1,234,567", "12.3%", 3, 0, "20270109")


def test_bound_array_filter_matches_isin(spark, sf001):
    from stepwise.operators.periods import filter_event_array
    from stepwise.sources import tables

    ev = tables.app_events(spark, sf001)
    names = ["clone_page_view", "clone_back", "no_such_event"]
    assert filter_event_array(ev, names).count() == ev.where(F.col("event_name").isin(names)).count() > 0
