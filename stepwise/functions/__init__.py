"""Column-level helpers shared by the operators."""

from stepwise.functions.dates import day_label, parse_day, shard_key
from stepwise.functions.params import first_param, param_string
from stepwise.functions.rates import (
    pct_even,
    pct_up,
    round_half_even,
    round_half_up,
    share_up,
)

__all__ = [
    "day_label",
    "first_param",
    "param_string",
    "parse_day",
    "pct_even",
    "pct_up",
    "round_half_even",
    "round_half_up",
    "share_up",
    "shard_key",
]
