"""Aggregate expressions with exact decimal semantics.

Percentages are computed from exact totals with integer arithmetic, so the result
does not depend on how Spark sizes intermediate decimals and never rounds twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon.schemas import TOTAL

# Payout statuses of a ledger row, as the posting rules spell them.
STATUSES = ("Processed", "Pending", "Discrepancy", "On Hold")

# Commission rate per seller tier; any other tier (or no seller) pays the default.
TIER_RATES = {
    "Platinum": Decimal("0.0800"),
    "Gold": Decimal("0.1000"),
    "Silver": Decimal("0.1200"),
}
DEFAULT_RATE = Decimal("0.1500")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer_units(value: Column, scale: int) -> Column:
    """The exact integer value * 10**scale of a decimal or integral column."""
    if scale == 0:
        return value.cast("decimal(38,0)")
    scaled = value.cast("decimal(38,{})".format(scale)) * F.lit(10**scale).cast("decimal(20,0)")
    return scaled.cast("decimal(38,0)")


def percent(
    numerator: Column | str,
    denominator: Column | str,
    num_scale: int = 2,
    den_scale: int = 2,
    digits: int = 2,
) -> Column:
    """numerator / denominator * 100, rounded to ``digits`` places with halves away
    from zero, as a double; null when the denominator is 0 or null.

    ``num_scale`` and ``den_scale`` are the decimal scales of the two inputs (0 for
    counts, 2 for money, 4 for rates). The rounding is done on exact integers; the
    result is then converted to double, which is exact for any value below 2**53
    hundredths (about 9e13 percent).
    """
    n = _integer_units(_as_col(numerator), num_scale)
    d = _integer_units(_as_col(denominator), den_scale)
    exponent = den_scale - num_scale + 2 + digits
    if exponent > 0:
        n = n * F.lit(10**exponent).cast("decimal(38,0)")
    elif exponent < 0:
        d = d * F.lit(10 ** (-exponent)).cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    d = d.cast("decimal(38,0)")
    # floor((2|n| + |d|) / 2|d|) on exact integers: subtract the remainder first so
    # the decimal division has an exact integral result.
    top = (F.abs(n) * 2 + F.abs(d)).cast("decimal(38,0)")
    bottom = (F.abs(d) * 2).cast("decimal(38,0)")
    units = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**digits)))


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column as decimal(38,2); nulls are skipped."""
    return F.sum(_as_col(c)).cast(TOTAL)


def status_is(status: str) -> Column:
    """True where the stored status equals ``status`` exactly (case and spaces matter)."""
    return F.col("status") == F.lit(status)


def count_status(status: str) -> Column:
    """Number of rows whose stored status is exactly ``status``."""
    return F.count_if(status_is(status)).cast("bigint")


def discrepancy_value() -> Column:
    """Sum of |discrepancy_amount| over rows with status Discrepancy; null amounts as 0."""
    amount = F.abs(F.coalesce(F.col("discrepancy_amount"), F.lit(0).cast("decimal(18,2)")))
    return F.sum(F.when(status_is("Discrepancy"), amount).otherwise(F.lit(0).cast("decimal(18,2)"))).cast(TOTAL)
