"""Day keys of the export.

Shards and event days are written as ``YYYYMMDD`` strings. Parsing is strict:
anything that is not eight digits forming a real calendar date becomes NULL,
so a malformed key never matches a date range and can be quarantined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyyMMdd"


def parse_day(col: Column | str) -> Column:
    """``YYYYMMDD`` string -> date, NULL when malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, DAY_KEY_FORMAT))


def shard_key(day: dt.date) -> str:
    """Date -> the ``YYYYMMDD`` suffix used by the export."""
    return day.strftime("%Y%m%d")


def day_label(col: Column | str) -> Column:
    """Date -> ``MM-dd`` display label."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MM-dd")


EPOCH_NTZ = dt.datetime(1970, 1, 1)


def ntz_to_instant(col: Column | str) -> Column:
    """Zone-free UTC wall time -> TIMESTAMP instant, independent of the session time zone.

    Event-time watermarks need a TIMESTAMP column; going through epoch
    microseconds keeps the conversion free of any time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(EPOCH_NTZ).cast("timestamp_ntz"), c))


def instant_to_ntz(col: Column | str) -> Column:
    """TIMESTAMP instant -> zone-free UTC wall time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.lit(EPOCH_NTZ).cast("timestamp_ntz"))


def micros_to_ntz(col: Column | str) -> Column:
    """Microseconds since 1970 UTC -> zone-free UTC wall time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, F.lit(EPOCH_NTZ).cast("timestamp_ntz"))
