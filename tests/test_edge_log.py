"""Worked results on the hand-made edge log (see ``edge_log``)."""

from __future__ import annotations

import pytest

from stepwise import jobs
from stepwise.operators import breakdowns as bd
from tests.edge_log import AS_OF, write_edge_tables


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def by_period(rows, *cols):
    out = {}
    for r in rows:
        out.setdefault(r["period"], []).append(tuple(r[c] for c in cols))
    return {k: sorted(v) for k, v in out.items()}


def test_funnel_conversion(spark, edge):
    rows = jobs.funnel_conversion(spark, edge, AS_OF).orderBy("period", "step_no").collect()
    got = by_period(rows, "step_no", "events", "users", "step_rate", "overall_rate")
    assert got["d1"] == [(1, 4, 2, 100.0, 100.0), (2, 6, 3, 150.0, 150.0), (3, 0, 0, 0.0, 0.0), (4, 2, 1, 0.0, 50.0), (5, 3, 2, 200.0, 100.0)]
    assert got["d3"] == [(1, 5, 3, 100.0, 100.0), (2, 6, 3, 100.0, 100.0), (3, 1, 1, 33.3, 33.3), (4, 2, 1, 100.0, 33.3), (5, 3, 2, 200.0, 66.7)]
    assert got["d7"] == [(1, 7, 4, 100.0, 100.0), (2, 6, 3, 75.0, 75.0), (3, 1, 1, 33.3, 25.0), (4, 2, 1, 100.0, 25.0), (5, 3, 2, 200.0, 50.0)]


def test_single_step_metrics(spark, edge):
    manual = by_period(jobs.manual_select_usage(spark, edge, AS_OF).collect(), "events", "users")
    assert manual == {"d1": [(1, 1)], "d3": [(1, 1)], "d7": [(1, 1)]}
    edits = by_period(jobs.description_edit_users(spark, edge, AS_OF).collect(), "total_users", "with_change")
    assert edits == {"d1": [(3, 1)], "d3": [(3, 1)], "d7": [(3, 1)]}


def test_kpis(spark, edge):
    rows = {r["period"]: r for r in jobs.kpi_summary(spark, edge, AS_OF).collect()}
    assert [rows[p]["completion_rate"] for p in ("d1", "d3", "d7")] == [50.0, 33.33, 25.0]
    assert [(rows[p]["upgrade_click_users"], rows[p]["upgrade_and_paid_users"], rows[p]["upgrade_rate"]) for p in ("d1", "d3", "d7")] == [
        (3, 0, 0.0),
        (3, 1, 33.33),
        (3, 1, 33.33),
    ]
    assert all(rows[p]["user_rate"] == 200.0 and rows[p]["count_rate"] == 100.0 for p in rows)


def test_top_sources_group_before_relabelling(spark, edge):
    rows = jobs.top_add_sources(spark, edge, AS_OF).collect()
    got = by_period(rows, "rank", "value", "label", "events", "users")
    want = [(1, "/a", "/a", 2, 2), (2, None, "unknown", 2, 2), (3, "", "unknown", 1, 1), (4, "/b", "/b", 1, 1)]
    assert got == {"d1": want, "d3": want, "d7": want}


def test_shares(spark, edge):
    c = jobs.context(spark, edge, AS_OF)
    shares = by_period(bd.source_share(spark, c.events, c.spec, c.periods, ("/a", "/b")).collect(), "source", "share")
    assert shares["d1"] == [("/a", 66.7), ("/b", 33.3)]
    exits = by_period(jobs.exit_share(spark, edge, AS_OF).collect(), "event_name", "share")
    assert exits["d7"] == [("clone_back", 33.3), ("clone_use_voice", 66.7)]
    adoption = by_period(jobs.manual_select_adoption(spark, edge, AS_OF).collect(), "share")
    assert adoption == {"d1": [(0.0,)], "d3": [(100.0,)], "d7": [(100.0,)]}


def test_trend_days_cross_the_year_in_date_order(spark, edge):
    rows = jobs.daily_trend(spark, edge, AS_OF).collect()
    assert len(rows) == 24
    labels = []
    for r in rows:
        if r["label"] not in labels:
            labels.append(r["label"])
    assert labels == ["12-20", "12-26", "12-27", "12-30", "12-31", "01-02"]
    pct = {(r["label"], r["event_name"]): r["pct"] for r in jobs.trend_percent_of_exposure(spark, edge, AS_OF).collect()}
    assert pct[("12-20", "clone_save_ok")] == 100.0


def test_empty_periods_give_zero_rows(spark, edge):
    later = AS_OF.replace(year=2027)
    assert len(jobs.funnel_conversion(spark, edge, later).collect()) == 15
    assert [r["events"] for r in jobs.manual_select_usage(spark, edge, later).collect()] == [0, 0, 0]
    assert jobs.entry_distribution(spark, edge, later).count() == 0
    assert jobs.top_add_sources(spark, edge, later).count() == 0
    rates = {r["step_no"]: (r["step_rate"], r["overall_rate"]) for r in jobs.funnel_conversion(spark, edge, later).collect()}
    assert rates[1] == (100.0, 0.0) and rates[2] == (0.0, 0.0)
