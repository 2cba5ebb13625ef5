"""A small hand-made event log whose results are worked out by hand.

The report date 2026-01-03 puts every trailing window across a year
boundary. Rows sit on and just outside period bounds, test the composite
exit step (a device with both exit events), the description change rule,
NULL devices, repeated rows and a payment made before the upgrade click.
All ids and values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

from stepwise.sources.tables import APP_EVENTS, EVENT_ROLES, REPORT_PERIODS

AS_OF = dt.date(2026, 1, 3)

EXPOSURE, ADD, PREVIEW, SAVE = "clone_page_view", "clone_add_click", "clone_preview_play", "clone_save_ok"
USE, BACK, ENTRY_A = "clone_use_voice", "clone_back", "studio_clone_click"
MANUAL, DESCRIBE, UPGRADE = "clone_manual_trim", "clone_save_description", "clone_upgrade_click"

ROLES = [
    (EXPOSURE, "exposure", 1, "exposure"),
    (ADD, "add", 2, "add"),
    (PREVIEW, "preview", 3, "preview"),
    (SAVE, "save", 4, "save"),
    (USE, "use", 5, "exit"),
    (BACK, "back", 5, "exit"),
    (ENTRY_A, "entry_a", None, None),
    ("library_clone_click", "entry_b", None, None),
    (MANUAL, "manual_select", None, None),
    (DESCRIBE, "save_description", None, None),
    (UPGRADE, "upgrade_click", None, None),
    ("purchase", "paid", None, None),
    ("in_app_purchase", "paid", None, None),
    ("subscription_purchase", "paid", None, None),
]

PERIODS = [("d1", 1, "yesterday"), ("d3", 3, "last 3 days"), ("d7", 7, "last 7 days")]


def _params(**kv):
    return [(k, (v, None, None)) for k, v in kv.items()]


def _from(v):
    return [("from", (v, None, None))]


# (day, device, event, params)
ROWS = [
    ("20260102", "u1", EXPOSURE, []),
    ("20260102", "u1", EXPOSURE, []),
    ("20260102", "u2", EXPOSURE, []),
    ("20260102", None, EXPOSURE, []),
    ("20260103", "u9", EXPOSURE, []),
    ("20251231", "u3", EXPOSURE, []),
    ("20251230", "u1", EXPOSURE, []),
    ("20251227", "u4", EXPOSURE, []),
    ("20251226", "u5", EXPOSURE, []),
    ("20251220", "u6", SAVE, []),
    ("20251219", "u7", SAVE, []),
    ("20260102", "u1", ADD, _from("/a")),
    ("20260102", "u2", ADD, _from("/a")),
    ("20260102", "u1", ADD, _from("/b")),
    ("20260102", "u1", ADD, []),
    ("20260102", "u2", ADD, []),
    ("20260102", "u3", ADD, _from("")),
    ("20260102", "u1", SAVE, []),
    ("20260102", "u1", SAVE, []),
    ("20260102", "u1", USE, []),
    ("20260102", "u8", USE, []),
    ("20260102", "u1", BACK, []),
    ("20251231", "u3", PREVIEW, []),
    ("20260102", "u2", MANUAL, []),
    ("20260102", "u1", ENTRY_A, []),
    ("20260102", "u1", DESCRIBE, _params(description="x", original_description="y")),
    ("20260102", "u2", DESCRIBE, _params(description="x", original_description="x")),
    ("20260102", "u3", DESCRIBE, _params(description="x")),
    ("20260102", "u1", UPGRADE, []),
    ("20260102", "u2", UPGRADE, []),
    ("20260102", None, UPGRADE, []),
    ("20251231", "u1", "purchase", []),
    ("20251231", "u1", "subscription_purchase", []),
    ("20260102", None, "in_app_purchase", []),
]


def write_edge_tables(spark, folder: str, log=None) -> str:
    """Write a log (default: the edge log) and the configuration tables as ``<name>.parquet`` under ``folder``.

    A log row is (day, device, event, params) or (shard day, event day, device, event, params).
    """
    rows = []
    for i, row in enumerate(log if log is not None else ROWS):
        shard, event_day, device, name, params = row if len(row) == 5 else (row[0], row[0], *row[1:])
        ts = dt.datetime.strptime(event_day, "%Y%m%d") + dt.timedelta(hours=1, seconds=i)
        rows.append((shard, event_day, ts, name, device, None, "IOS", "5.0", "US", params, None))
    spark.createDataFrame(rows, APP_EVENTS).coalesce(1).write.parquet(os.path.join(folder, "app_events.parquet"))
    spark.createDataFrame(ROLES, EVENT_ROLES).coalesce(1).write.parquet(os.path.join(folder, "event_roles.parquet"))
    spark.createDataFrame(PERIODS, REPORT_PERIODS).coalesce(1).write.parquet(os.path.join(folder, "report_periods.parquet"))
    return folder
