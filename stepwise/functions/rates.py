"""Percentages and their two rounding rules.

Rates are ratios of doubles computed as ``n / d * 100`` (divide first). Both
rounding rules act on the exact binary value of that double:

* half-even (``round_half_even``): an exact tie goes to the even digit, as
  the stored KPI rates do (1/32 -> 3.12);
* half-up (``round_half_up``): an exact tie goes up, as the displayed shares
  do (1/32 -> 3.13).

``format_number`` rounds the exact binary value half-even, so it gives the
first rule. A double is an exact tie at ``p`` decimals only when ``x * 2**(p+1)``
is an odd integer; there ``round`` (half-up on an exactly representable
value) gives the second rule, and everywhere else both rules agree.

Two zero-denominator rules exist too: KPI rates divide by ``max(d, 1)``
(3 over 0 is 300), shares return 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x: Column | str | float | int) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def round_half_even(x: Column | str, digits: int) -> Column:
    """Round the exact binary value of ``x``; exact ties to the even digit."""
    return F.regexp_replace(F.format_number(_col(x), digits), ",", "").cast("double")


def round_half_up(x: Column | str, digits: int) -> Column:
    """Round the exact binary value of ``x``; exact ties away from zero (up for positives)."""
    c = _col(x)
    tie = (F.abs(c) * float(2 ** (digits + 1))) % 2.0 == 1.0
    return F.when(tie, F.round(c, digits)).otherwise(round_half_even(c, digits))


def pct_even(n: Column | str, d: Column | str, digits: int = 2) -> Column:
    """KPI rate: ``n / max(d, 1) * 100`` rounded half-even; NULL counts are 0."""
    num = F.coalesce(_col(n), F.lit(0))
    den = F.greatest(F.coalesce(_col(d), F.lit(0)), F.lit(1))
    return round_half_even(num / den * 100.0, digits)


def pct_up(n: Column | str, d: Column | str, digits: int = 2) -> Column:
    """Percent of a baseline: ``n / max(d, 1) * 100`` rounded half-up."""
    num = F.coalesce(_col(n), F.lit(0))
    den = F.greatest(F.coalesce(_col(d), F.lit(0)), F.lit(1))
    return round_half_up(num / den * 100.0, digits)


def share_up(n: Column | str, d: Column | str, digits: int = 1) -> Column:
    """Share: ``n / d * 100`` rounded half-up, 0.0 when ``d`` is 0 or NULL."""
    num = F.coalesce(_col(n), F.lit(0))
    den = _col(d)
    return F.when(den > 0, round_half_up(num / den * 100.0, digits)).otherwise(F.lit(0.0))
