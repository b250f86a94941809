"""Repairing the posted ledger for reporting.

Seller ids, statuses and payment methods that differ from a known one only in case or in
white space at their ends are repaired. Amounts, rates and months stay as posted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions.metrics import STATUSES
from payrecon.operators.joins import attach_sellers, broadcast_if_small
from payrecon.schemas import LEDGER_COLUMNS, MONEY

PAYMENT_METHODS = ("NEFT", "IMPS", "UPI", "RTGS")
REPAIRED = ("seller_id", "status", "payment_method", "refund_amount", "discrepancy_amount")


def loose(text: Column | str) -> Column:
    """Text without white space at its ends (as Unicode has it), in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+\z", ""))


def _named(text: str, names: tuple[str, ...]) -> Column:
    """The one of ``names`` that ``text`` matches loosely, else null."""
    return F.coalesce(*[F.when(loose(text) == name.lower(), F.lit(name)) for name in names])


def seller_repairs(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each posted seller id that isn't registered, with the only registered one that it
    matches loosely (null if none or several do)."""
    registered = sellers.select("seller_id")
    near = registered.groupBy(loose("seller_id").alias("loose_id")).agg(F.count("*").alias("matches"), F.min("seller_id").alias("repaired_id"))
    posted = ledger.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    unknown = posted.join(registered, "seller_id", "left_anti").withColumn("loose_id", loose("seller_id"))
    return unknown.join(near.where("matches = 1"), "loose_id", "left").select("seller_id", "repaired_id", F.lit(True).alias("unregistered"))


def repaired_postings(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every posting as stored, with its ``repaired`` form and the ``reason`` if it can't be repaired."""
    repairs = broadcast_if_small(seller_repairs(ledger, sellers))
    rows = attach_sellers(ledger, repairs, ["repaired_id", "unregistered"], how="left")
    seller = F.when(F.col("unregistered"), F.col("repaired_id")).otherwise(F.col("seller_id"))
    status = _named("status", STATUSES)
    now = {
        "seller_id": seller,
        "status": status,
        "payment_method": F.coalesce(_named("payment_method", PAYMENT_METHODS), F.col("payment_method")),
        "refund_amount": F.coalesce("refund_amount", F.lit(0).cast(MONEY)),
        "discrepancy_amount": F.coalesce("discrepancy_amount", F.lit(0).cast(MONEY)),
    }
    reason = (
        F.when(F.col("seller_id").isNull(), F.lit("missing_seller_id"))
        .when(seller.isNull(), F.lit("unknown_seller"))
        .when(status.isNull(), F.lit("unknown_status"))
    )
    repaired = F.struct(*[now.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS])
    return rows.select(*LEDGER_COLUMNS, repaired.alias("repaired"), reason.alias("reason"))


def cleaned_ledger(postings: DataFrame) -> DataFrame:
    """One repaired row per sale; copies of a posting collapse."""
    return postings.where(F.col("reason").isNull()).select("repaired.*").distinct()


def beyond_repair(postings: DataFrame) -> DataFrame:
    """One row per sale that can't be repaired, as stored, with the reason."""
    return postings.where(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason").distinct()


def repair_counts(postings: DataFrame) -> DataFrame:
    """Per repaired column, the number of sales in the cleaned ledger that its repair changed."""
    changed = [(~F.col(c).eqNullSafe(F.col(f"repaired.{c}"))).alias(c) for c in REPAIRED]
    sales = postings.where(F.col("reason").isNull()).select("transaction_id", *changed).where(" or ".join(REPAIRED)).distinct()
    counts = [F.struct(F.lit(c).alias("repair"), F.count_if(c).alias("postings")) for c in REPAIRED]
    return sales.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
