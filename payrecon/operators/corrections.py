"""What the reconciliation's findings come to, seller by seller."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions import commission_amount, commission_rate_for_tier
from payrecon.functions.metrics import DEFAULT_RATE, TIER_RATES, status_is
from payrecon.operators.joins import attach_sellers
from payrecon.schemas import RATE, TOTAL


def seller_correction_statement(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per registered seller: payout errors, double postings and wrong commission, netted.

    A positive ``net_correction`` is owed to the seller, a negative one by the seller. The
    commission due is summed at every rate there is, so that a seller's tier is looked up
    once per seller instead of once per posting.
    """
    rates = [F.lit(r).cast(RATE) for r in sorted({*TIER_RATES.values(), DEFAULT_RATE})]
    sales = (
        ledger.where(F.col("seller_id").isNotNull())
        .groupBy("transaction_id", "seller_id", "status", "gmv", "commission_amount", "discrepancy_amount", "net_payout")
        .agg(F.count("*").alias("postings"))
    )

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL)

    error = F.when(status_is("Discrepancy"), F.col("discrepancy_amount"))
    totals = sales.groupBy("seller_id").agg(
        total(F.when(error > 0, error)).alias("overpaid"),
        total(F.when(error < 0, -error)).alias("underpaid"),
        total(F.col("net_payout") * (F.col("postings") - 1)).alias("paid_twice"),
        total("commission_amount").alias("charged"),
        *[total(commission_amount("gmv", rate)).alias(f"due_{k}") for k, rate in enumerate(rates)],
    )
    own_rate = commission_rate_for_tier("tier")
    due = F.coalesce(*[F.when(own_rate == rate, F.col(f"due_{k}")) for k, rate in enumerate(rates)])
    statement = attach_sellers(totals, sellers, ["seller_name", "tier"]).withColumn("commission_overcharged", (F.col("charged") - due).cast(TOTAL))
    net = F.col("underpaid") + F.col("commission_overcharged") - F.col("overpaid") - F.col("paid_twice")
    return (
        statement.where("overpaid <> 0 or underpaid <> 0 or paid_twice <> 0 or commission_overcharged <> 0")
        .select("seller_id", "seller_name", "overpaid", "underpaid", "paid_twice", "commission_overcharged", net.cast(TOTAL).alias("net_correction"))
        .orderBy(F.desc(F.abs("net_correction")), "seller_id")
    )
