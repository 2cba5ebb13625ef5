"""Device-level jobs on small made-up logs: gap sessions across midnight and bot flags."""

from __future__ import annotations

import datetime as dt

from stepwise.operators.sessions import automated_devices, device_gaps, inactivity_sessions
from stepwise.sources.tables import APP_EVENTS


def log(spark, rows):
    full = [("20270101", "20270101", ts, "screen_view", dev, None, "IOS", "5.0", "US", params, None) for dev, ts, params in rows]
    return spark.createDataFrame(full, APP_EVENTS)


def test_sessions_bridge_midnight_and_split_on_gaps(spark):
    t = dt.datetime(2027, 1, 1, 23, 50)
    rows = [
        ("a", t, []),
        ("a", t + dt.timedelta(minutes=20), []),  # next day, same session
        ("a", t + dt.timedelta(minutes=51), []),  # 31-minute gap: new session
        ("a", t + dt.timedelta(minutes=51), []),  # repeated row
        ("b", t, []),
        (None, t, []),
    ]
    got = sorted(tuple(r) for r in inactivity_sessions(log(spark, rows)).collect())
    assert got == [
        ("a", 1, t, t + dt.timedelta(minutes=20), 2),
        ("a", 2, t + dt.timedelta(minutes=51), t + dt.timedelta(minutes=51), 2),
        ("b", 1, t, t, 1),
    ]
    gaps = sorted((r["user_pseudo_id"], r["gap_s"]) for r in device_gaps(log(spark, rows)).collect() if r["gap_s"] is not None)
    assert gaps == [("a", 0.0), ("a", 1200.0), ("a", 1860.0)]


def test_regular_fast_devices_are_flagged(spark):
    start = dt.datetime(2027, 1, 1, 8)
    # Made-up traffic: a timer firing every 30 seconds, a person with irregular gaps, a debug build.
    timer = [("timer", start + dt.timedelta(seconds=30 * i), []) for i in range(400)]
    person = [("person", start + dt.timedelta(seconds=int(5 * 1.7 ** (i % 13)) + 3600 * (i // 13)), []) for i in range(260)]
    debug = [("debug", start, [("debug_mode", (None, 1, None))])]
    flags = {r["user_pseudo_id"]: r["automated"] for r in automated_devices(log(spark, timer + person + debug)).collect()}
    assert flags == {"timer": True, "person": False, "debug": True}


def brute_force_sessions(rows, gap_minutes=30):
    """Per device, sort all rows and cut where the gap exceeds the limit."""
    by_device = {}
    for dev, ts, _ in rows:
        if dev is not None:
            by_device.setdefault(dev, []).append(ts)
    out = []
    limit = dt.timedelta(minutes=gap_minutes)
    for dev, stamps in by_device.items():
        stamps.sort()
        no, first, last, n = 1, stamps[0], stamps[0], 1
        for ts in stamps[1:]:
            if ts - last > limit:
                out.append((dev, no, first, last, n))
                no, first, n = no + 1, ts, 0
            last, n = ts, n + 1
        out.append((dev, no, first, last, n))
    return sorted(out)


def test_sessions_match_brute_force_on_a_hot_device_and_edge_gaps(spark):
    t = dt.datetime(2027, 1, 1, 9, 10)
    rows = [
        ("edge", t, []),
        ("edge", t + dt.timedelta(minutes=30), []),  # exactly the limit: same session
        ("edge", t + dt.timedelta(minutes=60, microseconds=1), []),  # just over: new session, next hour
        ("edge", t + dt.timedelta(minutes=60, microseconds=1), []),
        ("edge", t + dt.timedelta(minutes=95), []),  # 35 minutes: new session within the hour
        ("edge", t + dt.timedelta(hours=5), []),  # several empty hours between
    ]
    # A made-up chatty device: most of all rows, bursts every few minutes with a long pause.
    hot = [("hot", t + dt.timedelta(seconds=97 * i + (2400 if i > 300 else 0)), []) for i in range(900)]
    rows += hot + [("lone", t, []), (None, t, [])]
    got = sorted(tuple(r) for r in inactivity_sessions(log(spark, rows)).collect())
    assert got == brute_force_sessions(rows)
    assert [r[1] for r in got if r[0] == "edge"] == [1, 2, 3, 4]


def test_gaps_match_brute_force_with_one_row_per_input_row(spark):
    t = dt.datetime(2027, 1, 1, 9, 59, 59)
    # Made-up traffic crossing hour boundaries, with repeated timestamps and idle hours.
    rows = [("hot", t + dt.timedelta(seconds=41 * i + (7200 if i > 150 else 0)), []) for i in range(400)]
    rows += [("hot", t, []), ("pair", t, []), ("pair", t + dt.timedelta(hours=3), []), (None, t, [])]
    want = []
    for dev in ("hot", "pair"):
        stamps = sorted(ts for d, ts, _ in rows if d == dev)
        want += [(dev, None)] + [(dev, (b - a).total_seconds()) for a, b in zip(stamps, stamps[1:])]
    got = [(r["user_pseudo_id"], r["gap_s"]) for r in device_gaps(log(spark, rows)).collect()]
    key = lambda x: (x[0], -1.0 if x[1] is None else x[1])
    assert sorted(got, key=key) == sorted(want, key=key)


def test_transitions_across_hours_match_brute_force(spark):
    from collections import Counter

    from stepwise.operators.sessions import next_event_transitions

    t = dt.datetime(2027, 1, 1, 10, 58)
    names = ["screen_view", "save", "open", "save"]
    sess = [("debug_mode", (None, 0, None)), ("ga_session_id", (None, 7, None))]
    rows = [("s", t + dt.timedelta(seconds=50 * i), names[i % 4], sess) for i in range(300)]
    rows += [("s", t, "open", sess), ("s", t + dt.timedelta(hours=4), "save", sess)]  # a tie and an idle gap
    full = [("20270101", "20270101", ts, name, dev, None, "IOS", "5.0", "US", params, None) for dev, ts, name, params in rows]
    got = {(r["event_name"], r["next_event_name"]): r["transitions"] for r in next_event_transitions(spark.createDataFrame(full, APP_EVENTS)).collect()}
    ordered = sorted((ts, name) for _, ts, name, _ in rows)
    want = Counter((a[1], b[1]) for a, b in zip(ordered, ordered[1:]))
    assert got == dict(want)


def test_first_save_after_exposure_matches_brute_force(spark):
    from stepwise.operators.sessions import first_exposure_to_save
    from stepwise.spec import FunnelSpec, Period

    spec = FunnelSpec(roles={}, steps=((1, "shown", ("shown",)), (2, "b", ("b",)), (3, "c", ("c",)), (4, "saved", ("saved",))))
    day = dt.date(2027, 1, 1)
    h = lambda hh, mm, ss=0: dt.datetime(2027, 1, 1, hh, mm, ss)
    events = [
        ("a", h(10, 5), "saved"), ("a", h(10, 20), "shown"), ("a", h(10, 40), "saved"),
        ("b", h(10, 10), "saved"), ("b", h(10, 50), "shown"), ("b", h(11, 0), "shown"), ("b", h(12, 30), "saved"),
        ("c", h(9, 0), "shown"), ("c", h(8, 59), "saved"),  # saved only before the exposure
        ("d", h(14, 0), "shown"), ("d", h(14, 0), "saved"),  # same instant
        ("e", h(15, 59, 59), "shown"), ("e", h(16, 0), "saved"), ("e", h(16, 0), "saved"),
        (None, h(10, 0), "shown"), (None, h(10, 1), "saved"),
    ]
    # A made-up chatty device: exposures and saves interleaved over several hours.
    events += [("hot", h(6, 0) + dt.timedelta(seconds=37 * i), "saved" if i % 5 == 0 else "shown") for i in range(1, 700)]
    full = [("20270101", "20270101", ts, name, dev, None, "IOS", "5.0", "US", [], None) for dev, ts, name in events]
    df = spark.createDataFrame(full, APP_EVENTS)
    got = {r["user_pseudo_id"]: r["seconds"] for r in first_exposure_to_save(df, spec, [Period("1d", 1, day, day)]).collect()}
    want = {}
    for dev in {d for d, _, _ in events if d is not None}:
        t0 = min(ts for d, ts, n in events if d == dev and n == "shown")
        later = [ts for d, ts, n in events if d == dev and n == "saved" and ts >= t0]
        if later:
            want[dev] = (min(later) - t0).total_seconds()
    assert got == want
    assert got["a"] == 1200.0 and got["b"] == 6000.0 and got["d"] == 0.0 and got["e"] == 1.0 and "c" not in got


def test_percentiles_of_heavily_tied_and_small_groups(spark):
    """Made-up values: a third of a large group is one value, and groups of one to three values."""
    from stepwise.operators.quantiles import nearest_rank

    groups = {"tied": [7.0] * 3000 + [float(k % 900) for k in range(6000)], "one": [4.0], "three": [3.0, 1.0, 2.0]}
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    for r in nearest_rank(rows, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect():
        values = sorted(groups[r["g"]])
        assert (r["n"], r["p50"], r["p90"]) == (len(values), *(values[-(-len(values) * p // 10) - 1] for p in (5, 9)))
