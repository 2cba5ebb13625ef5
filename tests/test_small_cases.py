"""Small cases the edge log does not cover: repeated keys, a source ranked sixth, late rows."""

from __future__ import annotations

from stepwise import jobs
from stepwise.operators import breakdowns as bd
from tests.edge_log import ADD, AS_OF, EXPOSURE, SAVE, write_edge_tables


def test_first_of_repeated_keys_wins(spark, tmp_path):
    log = [("20260102", "u1", ADD, [("from", ("/x", None, None)), ("from", ("/y", None, None))])]
    folder = write_edge_tables(spark, str(tmp_path), log)
    rows = jobs.top_add_sources(spark, folder, AS_OF).where("period = 'd1'").collect()
    assert [(r["value"], r["users"]) for r in rows] == [("/x", 1)]


def test_highlighted_source_ranked_sixth_counts_zero(spark, tmp_path):
    log = []
    for k, page in enumerate(["/a", "/p", "/q", "/r", "/s"]):
        for u in range(k + 2, 8):
            log.append(("20260102", f"{page}-u{u}", ADD, [("from", (page, None, None))]))
    log.append(("20260102", "lonely", ADD, [("from", ("/b", None, None))]))
    folder = write_edge_tables(spark, str(tmp_path), log)
    c = jobs.context(spark, folder, AS_OF)
    top = {r["value"] for r in bd.top_add_sources(c.events, c.spec, c.periods).where("period = 'd1'").collect()}
    assert "/b" not in top and "/a" in top
    shares = {r["source"]: (r["users"], r["share"]) for r in bd.source_share(spark, c.events, c.spec, c.periods, ("/a", "/b")).where("period = 'd1'").collect()}
    assert shares == {"/a": (6, 100.0), "/b": (0, 0.0)}


def test_late_row_counts_in_its_shard_and_trends_under_its_day(spark, tmp_path):
    # Exported into the 2026-01-02 shard, but it happened on 2025-12-10.
    log = [("20260102", "20251210", "late", EXPOSURE, []), ("20260102", "20260102", "u1", SAVE, [])]
    folder = write_edge_tables(spark, str(tmp_path), log)
    d1 = {r["step_no"]: r["users"] for r in jobs.funnel_step_counts(spark, folder, AS_OF).where("period = 'd1'").collect()}
    assert d1[1] == 1
    days = {(str(r["event_day"]), r["event_name"]): r["users"] for r in jobs.daily_trend(spark, folder, AS_OF).collect()}
    assert days[("2025-12-10", EXPOSURE)] == 1 and days[("2025-12-10", SAVE)] == 0
    assert days[("2026-01-02", SAVE)] == 1
