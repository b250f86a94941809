"""The posting rules that turn a sale into a payout ledger row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrecon.functions.metrics import DEFAULT_RATE, TIER_RATES
from payrecon.schemas import MONEY, RATE


def sale_month(date_col: Column | str = "transaction_date") -> Column:
    """The ``YYYY-MM`` key of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.date_format(c, "yyyy-MM")


def commission_rate_for_tier(tier: Column | str = "tier", rates=None, default=None) -> Column:
    """Commission rate for a seller tier. Only the exact tier names earn a reduced
    rate; other spellings, a null tier or a missing seller pay the default."""
    rates = TIER_RATES if rates is None else rates
    default = DEFAULT_RATE if default is None else default
    t = F.col(tier) if isinstance(tier, str) else tier
    expr = None
    for name, rate in rates.items():
        cond = t == F.lit(name)
        expr = F.when(cond, F.lit(rate).cast(RATE)) if expr is None else expr.when(cond, F.lit(rate).cast(RATE))
    return expr.otherwise(F.lit(default).cast(RATE)) if expr is not None else F.lit(default).cast(RATE)


def commission_amount(gmv: Column | str = "gmv", rate: Column | str = "commission_rate") -> Column:
    """gmv * rate rounded half-even to cents (commission is charged on the gross)."""
    g = F.col(gmv) if isinstance(gmv, str) else gmv
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.bround(g * r, 2).cast(MONEY)


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY))


def net_payout() -> Column:
    """gmv - commission - shipping - refund + discrepancy; missing amounts count as 0."""
    return (
        F.col("gmv")
        - F.col("commission_amount")
        - _zero_if_null("shipping_fee")
        - _zero_if_null("refund_amount")
        + _zero_if_null("discrepancy_amount")
    ).cast(MONEY)


def posting_status(net: Column | str = "net_payout") -> Column:
    """First match wins: a negative net puts the payout On Hold, then the discrepancy
    flag, then the pending flag; otherwise Processed. Null flags count as false."""
    n = F.col(net) if isinstance(net, str) else net
    return (
        F.when(n < 0, F.lit("On Hold"))
        .when(F.coalesce(F.col("is_discrepancy"), F.lit(False)), F.lit("Discrepancy"))
        .when(F.coalesce(F.col("is_pending"), F.lit(False)), F.lit("Pending"))
        .otherwise(F.lit("Processed"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))
