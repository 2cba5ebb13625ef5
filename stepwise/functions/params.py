"""Lookup of event parameters.

``event_params`` is an ordered array of ``{key, value: {string_value,
int_value, double_value}}``. A key may be missing or repeated; the first
element with exactly the given key wins, and a missing key gives NULL. The
lookup is a per-row higher-order function, so callers filter rows by event
name first and keep it off rows that do not need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_param(key: str, params: str = "event_params") -> Column:
    """The value struct of the first parameter keyed exactly ``key``, or NULL."""
    return F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)["value"]


def param_string(key: str, params: str = "event_params") -> Column:
    """``string_value`` of the first parameter keyed ``key``, or NULL."""
    return first_param(key, params)["string_value"]


def param_int(key: str, params: str = "event_params") -> Column:
    """``int_value`` of the first parameter keyed ``key``, or NULL."""
    return first_param(key, params)["int_value"]
