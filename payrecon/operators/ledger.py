"""Posting the raw sales feed as payout ledger rows.

A delivery is a feed row; exact repeats of a delivery are copies. Invalid
deliveries are quarantined with a reason. Of the valid deliveries of a sale, the
one received last wins; it is chosen with a ``max`` over a struct led by
``received_at``, which Spark aggregates partially before the shuffle, so repeated
deliveries are collapsed map-side and no group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions import (
    commission_amount,
    commission_rate_for_tier,
    net_payout,
    percent,
    posting_status,
    sale_month,
)
from payrecon.functions.metrics import DEFAULT_RATE
from payrecon.operators.joins import attach_sellers, broadcast_if_small
from payrecon.schemas import LEDGER_COLUMNS, MONEY, RATE, SALES_FEED_COLUMNS, TOTAL

# Reasons a delivery cannot be posted, in the order they are checked.
INVALID_REASONS = ("missing_transaction_date", "missing_seller_id", "missing_gmv", "negative_gmv")


def invalid_reason() -> Column:
    """The first failing check of a feed row, or null for a valid delivery."""
    return (
        F.when(F.col("transaction_date").isNull(), F.lit("missing_transaction_date"))
        .when(F.col("seller_id").isNull(), F.lit("missing_seller_id"))
        .when(F.col("gmv").isNull(), F.lit("missing_gmv"))
        .when(F.col("gmv") < 0, F.lit("negative_gmv"))
    )


def is_valid_delivery() -> Column:
    return (
        F.col("transaction_date").isNotNull()
        & F.col("seller_id").isNotNull()
        & F.col("gmv").isNotNull()
        & (F.col("gmv") >= 0)
    )


def quarantine_invalid_sales(feed: DataFrame) -> DataFrame:
    """Feed rows (repeats included) that cannot be posted, with the reason."""
    return feed.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull()).select(
        *SALES_FEED_COLUMNS, "reason"
    )


def one_per_sale(ledger: DataFrame) -> DataFrame:
    """The posted ledger with repeats of a transaction_id, which are copies, counted once."""
    payload = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    return ledger.groupBy("transaction_id").agg(F.max(F.struct(*payload)).alias("p")).select("transaction_id", "p.*").select(*LEDGER_COLUMNS)


def latest_valid_deliveries(feed: DataFrame) -> DataFrame:
    """One row per transaction_id: its valid delivery with the latest received_at.

    Rows equal in (transaction_id, received_at) are copies, so the winner is unique.
    """
    payload = [c for c in SALES_FEED_COLUMNS if c not in ("transaction_id", "received_at")]
    latest = (
        feed.where(is_valid_delivery())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("received_at", *payload)).alias("d"))
    )
    return latest.select("transaction_id", "d.*").select(*SALES_FEED_COLUMNS)


def with_month(sales: DataFrame) -> DataFrame:
    """Add ``month``, the sale date as ``YYYY-MM``."""
    return sales.withColumn("month", sale_month("transaction_date"))


def with_commission_rate(sales: DataFrame, sellers: DataFrame, rates=None, default=None) -> DataFrame:
    """Add ``commission_rate`` from the seller's tier (exact names only); unknown
    sellers and other spellings pay ``default``.

    Only sellers whose tier earns another rate than the default need a lookup: that
    part of the register is counted and broadcast when small, so the sales are neither
    read for it nor shuffled by seller; a larger part is joined with a shuffle, rows
    without a seller spread by a salted key.
    """
    default = DEFAULT_RATE if default is None else default
    special = (
        sellers.select("seller_id", commission_rate_for_tier("tier", rates, default).alias("_rate"))
        .where(F.col("_rate") != F.lit(default).cast(RATE))
    )
    special = broadcast_if_small(special)
    with_rate = attach_sellers(sales, special, ["_rate"], how="left")
    return with_rate.withColumn("commission_rate", F.coalesce(F.col("_rate"), F.lit(default).cast(RATE))).drop("_rate")


def with_commission(df: DataFrame) -> DataFrame:
    """Add ``commission_amount``: gmv * rate, half-even to cents, charged on the gross."""
    return df.withColumn("commission_amount", commission_amount())


def with_net_payout(df: DataFrame) -> DataFrame:
    """Record missing refund and discrepancy amounts as 0.00 and add ``net_payout``."""
    return (
        df.withColumn("refund_amount", F.coalesce(F.col("refund_amount"), F.lit(0).cast(MONEY)))
        .withColumn("discrepancy_amount", F.coalesce(F.col("discrepancy_amount"), F.lit(0).cast(MONEY)))
        .withColumn("net_payout", net_payout())
    )


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status``: On Hold, Discrepancy, Pending or Processed, first match wins."""
    return df.withColumn("status", posting_status())


def post_deliveries(deliveries: DataFrame, sellers: DataFrame) -> DataFrame:
    """Apply the posting rules to deliveries: month, commission rate by the seller's
    tier (default rate for unknown sellers), commission, net payout and status.

    Keeps ``is_discrepancy``, ``received_at`` and ``batch_id`` next to the ledger
    columns for callers that need them.
    """
    return (
        deliveries.transform(with_month)
        .transform(with_commission_rate, sellers)
        .transform(with_commission)
        .transform(with_net_payout)
        .transform(with_status)
        .select(*LEDGER_COLUMNS, "is_discrepancy", "received_at", "batch_id")
    )


def posted_sales(feed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Ledger rows built from the feed, with the winning delivery's flag and time."""
    return post_deliveries(latest_valid_deliveries(feed), sellers)


def build_payout_ledger(feed: DataFrame, sellers: DataFrame) -> DataFrame:
    """One ledger row per sale with a valid delivery, from its latest delivery."""
    return posted_sales(feed, sellers).select(*LEDGER_COLUMNS)


def ledger_profile(posted: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: posted transactions, registered sellers, flagged postings (whatever
    their status), flagged share and money totals.

    ``posted`` is the output of :func:`posted_sales`. The two inputs are summarised
    separately and combined by a union, not a join.
    """
    ledger_side = posted.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.coalesce(F.col("is_discrepancy"), F.lit(False))).alias("flagged"),
        F.sum("gmv").alias("total_gmv"),
        F.sum("net_payout").alias("total_net_payout"),
    ).withColumn("sellers", F.lit(0).cast("bigint"))
    seller_side = sellers.agg(F.count(F.lit(1)).alias("sellers"))
    both = ledger_side.unionByName(seller_side, allowMissingColumns=True).agg(
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("sellers").cast("bigint").alias("sellers"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.coalesce(F.sum("total_gmv"), F.lit(0)).cast(TOTAL).alias("total_gmv"),
        F.coalesce(F.sum("total_net_payout"), F.lit(0)).cast(TOTAL).alias("total_net_payout"),
    )
    return both.select(
        "transactions", "sellers", "flagged",
        percent("flagged", "transactions", num_scale=0, den_scale=0, digits=1).alias("flagged_pct"),
        "total_gmv", "total_net_payout",
    )


def hidden_discrepancies(posted: DataFrame) -> DataFrame:
    """Posted sales flagged as discrepancies that went On Hold (negative net) and so
    vanish from every discrepancy count."""
    return (
        posted.where(F.coalesce(F.col("is_discrepancy"), F.lit(False)) & (F.col("status") == "On Hold"))
        .select("transaction_id", "seller_id", "transaction_date", "gmv", "discrepancy_amount", "net_payout")
        .orderBy(F.desc(F.abs("discrepancy_amount")), "transaction_id")
    )
