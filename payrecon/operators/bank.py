"""The ad-hoc query bank as DataFrame operators.

Several of these resemble pipeline reports but differ in columns, filters, order or
formula; they share the metric expressions of ``payrecon.functions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions import money_sum, percent
from payrecon.operators.joins import attach_sellers
from payrecon.operators.reports import RISK_WEIGHTS, discrepancy_type, monthly_payout_summary, seller_totals
from payrecon.schemas import TOTAL


def monthly_discrepancy_tracking(ledger: DataFrame) -> DataFrame:
    """The monthly payout summary without its refund total."""
    return monthly_payout_summary(ledger).drop("total_refunds")


def top_sellers_by_gmv(ledger: DataFrame, sellers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` registered sellers with the highest GMV (ties by lower seller_id)."""
    totals = attach_sellers(seller_totals(ledger), sellers, ["seller_name", "tier", "category"])
    return (
        totals.select(
            "seller_id", "seller_name", "tier", "category", "txns",
            F.col("gmv_sum").cast(TOTAL).alias("total_gmv"),
            F.col("net_sum").cast(TOTAL).alias("net_payout"),
            F.col("discrepancies").alias("disc_count"),
            percent("refund_sum", "gmv_sum").alias("refund_rate_pct"),
        )
        .orderBy(F.desc("total_gmv"), "seller_id")
        .limit(k)
    )


def review_queue_rows(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every Discrepancy posting of a registered seller, whatever its amount, in no
    particular order (usable on a stream)."""
    flagged = ledger.where(F.col("status") == "Discrepancy")
    return attach_sellers(flagged, sellers, ["seller_name", "tier"]).select(
        "transaction_id", "seller_id", "seller_name", "tier", "month", "gmv", "net_payout",
        "discrepancy_amount",
        discrepancy_type().alias("discrepancy_type"),
        F.abs("discrepancy_amount").alias("abs_impact"),
    )


def discrepancy_review_queue(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """The review queue, largest impact first (null amounts last)."""
    return review_queue_rows(ledger, sellers).orderBy(F.desc_nulls_last("abs_impact"), "transaction_id")


def status_weighted_score(weights=None):
    w = RISK_WEIGHTS if weights is None else weights
    return (
        F.col("discrepancies") * w["Discrepancy"] + F.col("on_hold_txns") * w["On Hold"] + F.col("pending_txns") * w["Pending"]
    ).cast("bigint")


def high_risk_sellers(ledger: DataFrame, sellers: DataFrame, min_score: int = 10) -> DataFrame:
    """Registered sellers whose status-weighted score (no refund term) is above
    ``min_score``."""
    scored = seller_totals(ledger).select(
        "seller_id", status_weighted_score().alias("risk_score"), F.col("txns").alias("total_txns")
    )
    return (
        attach_sellers(scored.where(F.col("risk_score") > F.lit(min_score)), sellers, ["seller_name", "tier"])
        .select("seller_id", "seller_name", "tier", "risk_score", "total_txns")
        .orderBy(F.desc("risk_score"), "seller_id")
    )


def monthly_payout_totals(ledger: DataFrame) -> DataFrame:
    """Exact net payout per stored month (one row per month)."""
    return ledger.groupBy("month").agg(money_sum("net_payout").alias("total_payout"))


def payout_growth_pairs(ledger: DataFrame) -> DataFrame:
    """Each month's payout against every earlier month, as the bank writes it.

    The self-join runs on monthly totals, one row per month, so its quadratic
    size is bounded by the number of months, never by the number of postings.
    """
    totals = monthly_payout_totals(ledger)
    earlier = totals.select(F.col("month").alias("prev_month"), F.col("total_payout").alias("prev_payout"))
    paired = totals.join(F.broadcast(earlier), F.col("month") > F.col("prev_month"), "left")
    return (
        paired.select(
            "month", "total_payout", "prev_payout",
            percent(F.col("total_payout") - F.col("prev_payout"), F.col("prev_payout")).alias("mom_growth_pct"),
            "prev_month",
        )
        .orderBy("month", "prev_month")
        .drop("prev_month")
    )


def payout_growth_mom(ledger: DataFrame) -> DataFrame:
    """Each month's payout against the previous month present in the ledger."""
    totals = monthly_payout_totals(ledger)
    with_prev = totals.withColumn("prev_payout", F.lag("total_payout").over(Window.orderBy("month")))
    return with_prev.select(
        "month", "total_payout", "prev_payout",
        percent(F.col("total_payout") - F.col("prev_payout"), F.col("prev_payout")).alias("mom_growth_pct"),
    ).orderBy("month")
