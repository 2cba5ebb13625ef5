"""Reference SQL for DuckDB that states what a job returns, used to test the Spark jobs.

Each ``<job>.sql`` holds the body of one query over the tables registered
as views under their names (``app_events``, ``event_roles``,
``report_periods``, ``app_users``, ``raw_hits``). ``report_window.sql``
holds the common CTEs: the report date (day of the newest shard), the
resolved periods, the parsed export and its period-tagged rows.
Percentages are written with the two rounding rules of the jobs:
``printf('%.Nf', x)`` rounds the exact binary value half-even, and an exact
tie, where ``x * 2^(N+1)`` is odd, is rounded up with ``round``.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "report_window.sql"


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and p.name != PRELUDE
    )


def query(name: str) -> str:
    """The full DuckDB query of one job: the common CTEs followed by its body."""
    files = resources.files(__package__)
    if name in DERIVED:
        base, outer = DERIVED[name]
        return outer.format(base="(" + query(base) + ")")
    body = (files / f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("WITH"):
        return body
    return (files / PRELUDE).read_text() + body


# Jobs that select from another job's result: (base job, outer query over it).
DERIVED = {
    "completion_rate": (
        "kpi_summary",
        "SELECT period, exposure_users AS start_users, save_users AS end_users, completion_rate AS rate FROM {base}",
    ),
    "save_to_use_follow_through": (
        "kpi_summary",
        "SELECT period, save_users, save_events, use_users, use_events, user_rate, count_rate FROM {base}",
    ),
    "upgrade_paid_conversion": (
        "kpi_summary",
        "SELECT period, upgrade_click_users AS cohort_users, upgrade_and_paid_users AS converted_users, "
        "upgrade_rate AS rate FROM {base}",
    ),
    "daily_trend_wide": (
        "daily_trend",
        "SELECT event_day, label, "
        "sum(CASE WHEN event_name = 'clone_page_view' THEN users END) AS exposure, "
        "sum(CASE WHEN event_name = 'clone_add_click' THEN users END) AS \"add\", "
        "sum(CASE WHEN event_name = 'clone_preview_play' THEN users END) AS preview, "
        "sum(CASE WHEN event_name = 'clone_save_ok' THEN users END) AS save "
        "FROM {base} GROUP BY 1, 2",
    ),
}


def all_queries() -> dict[str, str]:
    return {n: query(n) for n in names() + sorted(DERIVED)}
