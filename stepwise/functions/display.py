"""Display helpers: grouped counts, percent labels, map lookups with defaults.

Formatting is fixed to grouped thousands with ``,`` and ``.`` as the decimal
mark, whatever the session locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def format_count(x: Column | str) -> Column:
    """12345 -> '12,345'."""
    return F.format_number(_c(x), 0)


def format_percent(x: Column | str, digits: int = 1) -> Column:
    """A percentage value -> '12.3%' (the value is already rounded by the rate helpers)."""
    return F.concat(F.format_number(_c(x), digits), F.lit("%"))


def lookup_or_zero(m: Column | str, key: str) -> Column:
    """A map value by key; a missing key or NULL value gives 0."""
    return F.coalesce(F.try_element_at(_c(m), F.lit(key)), F.lit(0))


def format_day_key(d: Column | str) -> Column:
    """Date -> ``YYYYMMDD`` shard key."""
    return F.date_format(_c(d), "yyyyMMdd")


def run_stamp(ts: Column | str) -> Column:
    """Timestamp -> 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")
