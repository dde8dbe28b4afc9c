"""Exact half-away-from-zero rounding of ratios, checked against Python decimals."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emporium.functions.rounding import div_round_half_up


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), st.integers(1, 10**7)), min_size=1, max_size=40))
def test_matches_decimal_rounding(spark, pairs):
    rows = [(Decimal(n) / 100, d) for n, d in pairs]
    df = spark.createDataFrame(rows, "num decimal(20,2), den bigint")
    got = [r[0] for r in df.select(div_round_half_up(F.col("num"), F.col("den"), 2)).collect()]
    want = [(num / Decimal(den)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for num, den in rows]
    assert got == want


def test_half_cases_and_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 200), (0, 0), (7, 2)], "num bigint, den bigint")
    got = [r[0] for r in df.select(div_round_half_up(F.col("num") * 100, F.col("den"), 1)).collect()]
    assert got == [Decimal("12.5"), Decimal("2.5"), None, Decimal("350.0")]
