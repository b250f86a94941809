"""What the reports need of a ledger, kept by adding what changes instead of reading it again.

A change is a posting with a ``sign``: 1 if the ledger gains it, -1 if it loses it. Balances
are the signed sums per month and seller; open discrepancies are the flagged postings that
were gained and not lost since. Both can be added up from step to step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions import status_is
from payrecon.schemas import LEDGER_COLUMNS, TOTAL

_SUMS = {"gmv_sum": "gmv", "commission_sum": "commission_amount", "refund_sum": "refund_amount", "net_sum": "net_payout", "rate_sum": "commission_rate"}
_STATUS_COUNTS = {"discrepancies": "Discrepancy", "on_hold_txns": "On Hold", "pending_txns": "Pending"}
_COUNTS = ["txns", *_STATUS_COUNTS]
_RATE_TOTAL = "decimal(38,4)"


def _type_of(name: str):
    return _RATE_TOTAL if name == "rate_sum" else TOTAL


def changed_postings(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the postings ``before`` into those ``after``; both have a sale once.

    Sales that are only in ``before`` stay as they are, and so do those whose postings are equal.
    """
    old = before.select("transaction_id", F.struct(*LEDGER_COLUMNS).alias("old"))
    both = after.select("transaction_id", F.struct(*LEDGER_COLUMNS).alias("new")).join(old, "transaction_id", "left")
    signed = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("p")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("p")))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(F.inline(signed)).where("p is not null").select("sign", "p.*")


def balances(changes: DataFrame) -> DataFrame:
    """Signed sums per month and seller. ``<sum>_known`` counts the amounts that aren't null."""
    signed = lambda value: F.when(F.col("sign") > 0, value).otherwise(-value)
    amount = F.abs(F.coalesce("discrepancy_amount", F.lit(0).cast("decimal(18,2)")))
    return changes.groupBy("month", "seller_id").agg(
        F.sum("sign").alias("txns"),
        *[F.sum(F.when(status_is(status), F.col("sign")).otherwise(0)).alias(name) for name, status in _STATUS_COUNTS.items()],
        F.coalesce(F.sum(F.when(status_is("Discrepancy"), signed(amount))), F.lit(0)).cast(TOTAL).alias("discrepancy_value"),
        *[F.coalesce(F.sum(signed(F.col(c))), F.lit(0)).cast(_type_of(name)).alias(name) for name, c in _SUMS.items()],
        *[F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{name}_known") for name, c in _SUMS.items()],
    )


def add_balances(*parts: DataFrame) -> DataFrame:
    """The sum of several balances, without months and sellers that have no posting left."""
    values = [f for f in parts[0].schema if f.name not in ("month", "seller_id")]
    rows = reduce(DataFrame.unionByName, parts).groupBy("month", "seller_id")
    return rows.agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values]).where("txns <> 0")


def known_sums(kept: DataFrame) -> DataFrame:
    """The balances with sums as reports show them: null if none of the amounts is known."""
    return kept.withColumns({name: F.when(F.col(f"{name}_known") > 0, F.col(name)) for name in _SUMS})


def totals_by(kept: DataFrame, *keys: str) -> DataFrame:
    """The balances' totals by month or seller; a sum is null if none of its amounts is known."""
    return kept.groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in _COUNTS], F.sum("discrepancy_value").cast(TOTAL).alias("discrepancy_value"),
        *[F.when(F.sum(f"{name}_known") > 0, F.sum(name)).cast(_type_of(name)).alias(name) for name in _SUMS],
    )


def open_discrepancies(*changes: DataFrame) -> DataFrame:
    """The flagged postings that were gained and not lost since, as changes with sign 1."""
    flagged = reduce(DataFrame.unionByName, changes).where(status_is("Discrepancy"))
    return flagged.groupBy(*LEDGER_COLUMNS).agg(F.sum("sign").cast("int").alias("sign")).where("sign > 0")
