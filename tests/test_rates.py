"""The two rounding rules and two zero-denominator rules of the percentages."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from stepwise.functions.rates import pct_even, pct_up, share_up


def to_fixed(x: float, digits: int) -> float:
    """Exact-binary rounding with ties up, the display rule."""
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def eval_rates(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "n long, d long")
    out = df.select("n", "d", pct_even("n", "d", digits).alias("even"), pct_up("n", "d", digits).alias("up"), share_up("n", "d", digits).alias("share"))
    return {(r["n"], r["d"]): (r["even"], r["up"], r["share"]) for r in out.collect()}


def test_known_cases(spark):
    got = eval_rates(spark, [(1, 32), (1, 4000), (3, 4000), (3, 0), (0, 0)], 2)
    assert got[(1, 32)][0] == 3.12 and got[(1, 32)][1] == 3.13
    assert got[(1, 4000)][0] == 0.03 and got[(3, 4000)][0] == 0.07
    assert got[(3, 0)][0] == 300.0 and got[(3, 0)][2] == 0.0
    assert got[(0, 0)] == (0.0, 0.0, 0.0)
    one = eval_rates(spark, [(3, 2000), (23, 80)], 1)
    assert one[(3, 2000)][2] == 0.1 and one[(23, 80)][2] == 28.7


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(1, 5000)), min_size=50, max_size=300))
def test_rules_match_exact_models(spark, pairs):
    pairs = [(n, d) for n, d in pairs if n <= d] + [(k, 8 * m) for k in range(1, 9) for m in (1, 2, 5, 25, 125)]
    for digits in (1, 2):
        got = eval_rates(spark, pairs, digits)
        for (n, d), (even, up, share) in got.items():
            x = n / max(d, 1) * 100
            assert even == round(x, digits), (n, d, digits)
            assert up == to_fixed(x, digits), (n, d, digits)
            assert share == to_fixed(n / d * 100, digits), (n, d, digits)
