"""Configuration of a report: tracked events, funnel steps and periods.

Both configuration tables are small by nature (one row per tracked event
name, one per named period). They are read once per job with a hard row
bound and turned into literals, so that event-name and shard filters are
constants that Catalyst pushes into the Parquet scan and folds into codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest configuration table accepted; beyond it the table is not
# configuration any more and must be joined instead of inlined.
MAX_CONFIG_ROWS = 10_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_CONFIG_ROWS, what: str = "table") -> list:
    """Collect a configuration table, refusing one larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a configuration table")
    return rows


@dataclass(frozen=True)
class FunnelSpec:
    """Tracked event names by role, and the ordered funnel steps."""

    roles: dict[str, tuple[str, ...]]
    steps: tuple[tuple[int, str, tuple[str, ...]], ...]
    tracked: tuple[str, ...] = field(default=())

    def names(self, *roles: str) -> list[str]:
        out: list[str] = []
        for r in roles:
            for n in self.roles.get(r, ()):
                if n not in out:
                    out.append(n)
        return out

    def step_names(self, max_step: int | None = None) -> list[str]:
        out: list[str] = []
        for no, _, names in self.steps:
            if max_step is None or no <= max_step:
                out.extend(n for n in names if n not in out)
        return out

    def step_names_of(self, step_no: int) -> list[str]:
        """Exact event names of one step."""
        for no, _, names in self.steps:
            if no == step_no:
                return list(names)
        return []

    def step_no(self, name_col: str = "event_name", max_step: int | None = None) -> Column:
        """CASE on the exact event name -> step number, NULL outside the funnel."""
        expr = None
        for no, _, names in self.steps:
            if max_step is not None and no > max_step:
                continue
            cond = F.col(name_col).isin(list(names))
            expr = F.when(cond, F.lit(no)) if expr is None else expr.when(cond, F.lit(no))
        return (expr if expr is not None else F.lit(None)).cast("int")

    def step_label(self, no_col: str = "step_no") -> Column:
        expr = None
        for no, step, _ in self.steps:
            cond = F.col(no_col) == no
            expr = F.when(cond, F.lit(step)) if expr is None else expr.when(cond, F.lit(step))
        return expr if expr is not None else F.lit(None).cast("string")

    def step_frame(self, spark: SparkSession, max_step: int | None = None) -> DataFrame:
        rows = [(no, step) for no, step, _ in self.steps if max_step is None or no <= max_step]
        return spark.createDataFrame(rows, "step_no int, step string")


@dataclass(frozen=True)
class Period:
    """A named trailing period: shard days ``lo .. hi`` inclusive."""

    name: str
    n_days: int
    lo: dt.date
    hi: dt.date


def funnel_spec_from_roles(roles_df: DataFrame) -> FunnelSpec:
    rows = collect_bounded(roles_df.select("event_name", "role", "step_no", "step"), what="event_roles")
    roles: dict[str, list[str]] = {}
    steps: dict[int, tuple[str, list[str]]] = {}
    for r in sorted(rows, key=lambda r: r["event_name"]):
        roles.setdefault(r["role"], []).append(r["event_name"])
        if r["step_no"] is not None:
            label, names = steps.setdefault(int(r["step_no"]), (r["step"], []))
            names.append(r["event_name"])
    return FunnelSpec(
        roles={k: tuple(v) for k, v in roles.items()},
        steps=tuple((no, label, tuple(names)) for no, (label, names) in sorted(steps.items())),
        tracked=tuple(sorted(r["event_name"] for r in rows)),
    )


def resolve_periods(periods_df: DataFrame, as_of: dt.date) -> list[Period]:
    """Named periods -> inclusive shard bounds ``as_of - n_days .. as_of - 1``."""
    rows = collect_bounded(periods_df.select("period", "n_days"), what="report_periods")
    out = []
    for r in sorted(rows, key=lambda r: (r["n_days"], r["period"])):
        n = r["n_days"]
        if n is None or n < 1:
            raise ValueError(f"period {r['period']!r} has n_days={n}; periods need at least one day")
        out.append(Period(r["period"], int(n), as_of - dt.timedelta(days=n), as_of - dt.timedelta(days=1)))
    return out


def period_frame(spark: SparkSession, periods: list[Period]) -> DataFrame:
    rows = [(p.name, p.n_days, p.lo, p.hi) for p in periods]
    return spark.createDataFrame(rows, "period string, n_days int, lo date, hi date")
