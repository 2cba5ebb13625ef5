"""Jobs without reference SQL, checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
import pytest

from tests.conftest import data_root

from stepwise import jobs
from stepwise.operators.quantiles import nearest_rank
from tests.compare import duck


def union_find_persons(con):
    edges = con.execute(
        """
        SELECT DISTINCT user_pseudo_id, user_id FROM (
            SELECT user_pseudo_id, user_id FROM app_events UNION ALL SELECT user_pseudo_id, user_id FROM app_users)
        WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
        """
    ).fetchall()
    nodes = [r[0] for r in con.execute(
        "SELECT DISTINCT user_pseudo_id FROM (SELECT user_pseudo_id FROM app_events UNION ALL SELECT user_pseudo_id FROM app_users) WHERE user_pseudo_id IS NOT NULL"
    ).fetchall()]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_device = {}
    for device, account in edges:
        if account in first_device:
            a, b = find(device), find(first_device[account])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_device[account] = device
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    accounts = {}
    for device, account in edges:
        accounts.setdefault(find(device), set()).add(account)
    out = {}
    for members in groups.values():
        person = min(members)
        for m in members:
            out[m] = (person, len(members), len(accounts.get(find(m), ())))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_components(spark, folder):
    sf01 = os.path.join(data_root(), folder)
    want = union_find_persons(duck(sf01))
    got = {r["user_pseudo_id"]: (r["person_id"], r["devices"], r["accounts"]) for r in jobs.identity_components(spark, sf01).collect()}
    assert got == want
    assert any(v[1] > 1 for v in got.values()), "the data should link some devices"


def test_person_funnel_counts(spark, sf01):
    persons = union_find_persons(duck(sf01))
    steps = {r["period"] + str(r["step_no"]): r for r in jobs.funnel_step_counts(spark, sf01).collect()}
    con = duck(sf01)
    con.execute("CREATE TABLE persons (user_pseudo_id VARCHAR, person_id VARCHAR)")
    con.executemany("INSERT INTO persons VALUES (?, ?)", [(k, v[0]) for k, v in persons.items()])
    from stepwise.sql import PRELUDE
    from importlib import resources

    prelude = (resources.files("stepwise.sql") / PRELUDE).read_text()
    want = {
        (p, s): n
        for p, s, n in con.execute(
            prelude
            + """
            SELECT period, r.step_no, count(DISTINCT x.person_id)
            FROM pev JOIN roles r USING (event_name) LEFT JOIN persons x USING (user_pseudo_id)
            WHERE r.step_no IS NOT NULL GROUP BY 1, 2
            """
        ).fetchall()
    }
    for r in jobs.person_funnel_counts(spark, sf01).collect():
        assert r["events"] == steps[r["period"] + str(r["step_no"])]["events"]
        assert r["persons"] == want.get((r["period"], r["step_no"]), 0)
        assert r["persons"] <= steps[r["period"] + str(r["step_no"])]["users"]


def test_approximate_users_within_two_percent(spark, sf01):
    exact = {(r["period"], r["step_no"]): (r["events"], r["users"]) for r in jobs.funnel_step_counts(spark, sf01).collect()}
    for r in jobs.approx_step_users(spark, sf01).collect():
        events, users = exact[(r["period"], r["step_no"])]
        assert r["events"] == events
        assert abs(r["users"] - users) <= 0.02 * users
    want = {
        (d, n): u
        for d, n, u in duck(sf01).execute(
            "SELECT strptime(event_date, '%Y%m%d')::DATE, event_name, count(DISTINCT user_pseudo_id) FROM app_events GROUP BY 1, 2"
        ).fetchall()
    }
    got = jobs.approx_daily_event_users(spark, sf01).collect()
    assert len(got) == len(want)
    for r in got:
        u = want[(r["event_day"], r["event_name"])]
        assert abs(r["users"] - u) <= 0.02 * u and (u != 0 or r["users"] == 0)


def test_approximate_quantiles_rank_within_one_percent(spark, sf01):
    from stepwise.operators.sessions import first_exposure_to_save

    c = jobs.context(spark, sf01)
    values = {}
    for r in first_exposure_to_save(c.events, c.spec, c.periods).collect():
        values.setdefault(r["period"], []).append(r["seconds"])
    for r in jobs.approx_time_to_save_quantiles(spark, sf01).collect():
        v = sorted(values[r["period"]])
        n = len(v)
        assert r["users"] == n
        for p, got in ((0.5, r["p50_seconds"]), (0.9, r["p90_seconds"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= 0.01 * n


def test_exact_quantiles_on_a_large_group(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.exponential(100.0, 60_000), 3)
    df = spark.createDataFrame([(("a" if i % 3 else "b"), float(x)) for i, x in enumerate(vals)], "g string, v double")
    got = {r["g"]: r for r in nearest_rank(df, ["g"], "v", {"p50": 0.5, "p99": 0.99}).collect()}
    for g in ("a", "b"):
        v = np.sort(np.array([x for i, x in enumerate(vals) if (("a" if i % 3 else "b") == g)]))
        n = len(v)
        assert got[g]["n"] == n
        assert got[g]["p50"] == v[math.ceil(0.5 * n) - 1]
        assert got[g]["p99"] == v[math.ceil(0.99 * n) - 1]


def python_hits(con):
    rows = con.execute("SELECT hit_id, received_ts, stream_id, body FROM raw_hits").fetchall()
    valid, bad = [], {}
    for hit_id, received, stream, body in rows:
        try:
            o = json.loads(body)
        except (ValueError, TypeError):
            bad[hit_id] = "not_json"
            continue
        if not isinstance(o, dict):
            bad[hit_id] = "not_object"
            continue
        cid, name, ts = o.get("client_event_id"), o.get("event_name"), o.get("event_timestamp_us")
        if not (isinstance(cid, str) and cid):
            bad[hit_id] = "no_client_event_id"
        elif not (isinstance(name, str) and name):
            bad[hit_id] = "no_event_name"
        elif not (isinstance(ts, int) and not isinstance(ts, bool) and ts >= 10**15):
            bad[hit_id] = "bad_timestamp"
        else:
            uid = o.get("user_pseudo_id")
            plat = o.get("platform")
            params = o.get("params") if isinstance(o.get("params"), dict) else {}
            frm = params.get("from")
            frm = None if frm is None else (frm if isinstance(frm, str) else json.dumps(frm))
            event_ts = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=ts)
            valid.append((cid, name, uid if isinstance(uid, str) else None, event_ts, plat if isinstance(plat, str) else None, frm, hit_id, received, stream))
    return valid, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hit_validation_and_redelivery(spark, folder):
    sf01 = os.path.join(data_root(), folder)
    valid, bad = python_hits(duck(sf01))
    got_bad = {r["hit_id"]: r["reason"] for r in jobs.raw_hit_quarantine(spark, sf01).collect()}
    assert got_bad == bad
    first = {}
    for row in sorted(valid, key=lambda r: (r[7], r[6])):
        first.setdefault(row[0], row[:8])
    got = {r["client_event_id"]: tuple(r) for r in jobs.parse_raw_hits_stream(spark, sf01).collect()}
    assert got == first


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hit_delivery_latency(spark, folder):
    sf01 = os.path.join(data_root(), folder)
    valid, _ = python_hits(duck(sf01))
    per_stream = {}
    for cid, _, _, event_ts, _, _, _, received, stream in valid:
        per_stream.setdefault(stream, []).append((cid, (received - event_ts).total_seconds()))
    for r in jobs.hit_delivery_latency(spark, sf01).collect():
        rows = per_stream[r["stream_id"]]
        delays = sorted(d for _, d in rows)
        n = len(delays)
        assert r["hits"] == n
        assert r["redeliveries"] == n - len({c for c, _ in rows})
        assert r["late_hits"] == sum(d > 3600 for d in delays)
        assert math.isclose(r["p50_delay_s"], delays[math.ceil(0.5 * n) - 1], abs_tol=1e-6)
        assert math.isclose(r["p99_delay_s"], delays[math.ceil(0.99 * n) - 1], abs_tol=1e-6)


@pytest.mark.parametrize("days", [3, 7])
def test_backfill_equals_single_runs(spark, sf001, days):
    """Three dates tag rows inline; seven (21 date-period pairs) go through the day map join."""
    last = dt.date(2027, 1, 10)
    first = last - dt.timedelta(days=days - 1)
    hist = {(r["as_of"], r["period"]): r.asDict() for r in jobs.kpi_history_backfill(spark, sf001, first, last).collect()}
    assert len(hist) == 3 * days
    for k in range(days):
        day = first + dt.timedelta(days=k)
        for r in jobs.kpi_summary(spark, sf001, day).collect():
            h = dict(hist[(day, r["period"])])
            h.pop("as_of")
            assert h == r.asDict()


def test_sampled_funnel_estimate(spark, sf01):
    exact = {(r["period"], r["step_no"]): r["users"] for r in jobs.funnel_step_counts(spark, sf01).collect()}
    first = {(r["period"], r["step_no"]): tuple(r) for r in jobs.sampled_funnel_estimate(spark, sf01).collect()}
    again = {(r["period"], r["step_no"]): tuple(r) for r in jobs.sampled_funnel_estimate(spark, sf01).collect()}
    assert first == again and len(first) == 15
    for key, (_, _, _, sampled, est_users, _) in first.items():
        assert sampled <= exact[key]
        assert est_users == round(sampled * 10)
    # With about a tenth of the devices the estimate lands near the exact value for the larger steps.
    big = [k for k, v in exact.items() if v >= 300]
    assert all(abs(first[k][4] - exact[k]) <= 0.35 * exact[k] for k in big)
