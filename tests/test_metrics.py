"""Exact percentages: the rounding matches rational arithmetic, halves away from zero."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from payrecon.functions import percent


def expected_pct(n: Decimal, d: Decimal, digits: int = 2):
    if d == 0:
        return None
    q = Fraction(n) / Fraction(d) * 100
    scaled = Fraction(q) * 10**digits
    magnitude = abs(scaled)
    units = int(magnitude + Fraction(1, 2))  # floor(|x| + 1/2): halves away from zero
    units = -units if scaled < 0 else units
    return float(Decimal(units) / Decimal(10**digits))


cents = st.integers(min_value=-(10**15), max_value=10**15).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=40, deadline=None)
@given(pairs=st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_percent_matches_rational_rounding(spark, pairs):
    # Doubles hold every value up to 2**53 hundredths exactly; beyond that (about
    # 9e13 percent) the conversion to double rounds on its own.
    pairs = [(n, d) for n, d in pairs if d == 0 or abs(Fraction(n) / Fraction(d)) * 10**4 < 2**52]
    if not pairs:
        return
    df = spark.createDataFrame(pairs, "n decimal(38,2), d decimal(38,2)")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [expected_pct(n, d) for n, d in pairs]


def test_exact_halves_round_away_from_zero(spark):
    rows = [(Decimal("1.00"), Decimal("800.00")), (Decimal("-1.00"), Decimal("800.00")), (Decimal("1.00"), Decimal("-800.00"))]
    df = spark.createDataFrame(rows, "n decimal(38,2), d decimal(38,2)")
    assert [r[0] for r in df.select(percent("n", "d")).collect()] == [0.13, -0.13, -0.13]  # 0.125 %


def test_rates_and_counts(spark):
    df = spark.createDataFrame([(Decimal("0.3600"), 3, 7, 9)], "r decimal(15,4), c bigint, a bigint, b bigint")
    row = df.select(
        percent("r", "c", num_scale=4, den_scale=0).alias("avg"),
        percent("a", "b", num_scale=0, den_scale=0).alias("share"),
        percent("a", "b", num_scale=0, den_scale=0, digits=1).alias("share1"),
    ).collect()[0]
    assert (row["avg"], row["share"], row["share1"]) == (12.0, 77.78, 77.8)


def test_half_up_known_value():
    assert float(Decimal("77.777").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) == expected_pct(Decimal(7), Decimal(9))
