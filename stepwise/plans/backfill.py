"""KPI history: the KPI summary for every report date of a range, in one scan.

Each (report date, period) pair is a named window of shards, so the export
is read once over the union of all windows and every row is tagged with
each pair whose window holds it; the KPI aggregation then runs with the
pair as its key. Every pair is computed exactly as a single run for that
report date would compute it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators import kpis
from stepwise.spec import FunnelSpec, Period

SEP = "|"


def history_periods(periods_for, first: dt.date, last: dt.date) -> list[Period]:
    out = []
    day = first
    while day <= last:
        for p in periods_for(day):
            out.append(Period(day.isoformat() + SEP + p.name, p.n_days, p.lo, p.hi))
        day += dt.timedelta(days=1)
    return out


def kpi_history(spark: SparkSession, ev: DataFrame, spec: FunnelSpec, pairs: list[Period]) -> DataFrame:
    summary = kpis.kpi_summary(spark, ev, spec, pairs)
    parts = F.split(F.col("period"), "[" + SEP + "]", 2)
    return summary.select(F.to_date(parts[0]).alias("as_of"), parts[1].alias("period"), *kpis.KPI_COLUMNS[1:])
