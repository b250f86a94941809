"""Data-quality audits of the seller register, the posted ledger and the feed.

Each audit lists the offending records rather than correcting them: reports trust
the stored values, so these lists are what a reviewer fixes at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions import commission_amount, commission_rate_for_tier, percent, sale_month, utc_date
from payrecon.functions.metrics import STATUSES, TIER_RATES
from payrecon.operators.joins import attach_sellers, broadcast_if_small
from payrecon.operators.ledger import is_valid_delivery, posted_sales
from payrecon.schemas import MONEY, TOTAL


def seller_master_checks(sellers: DataFrame) -> DataFrame:
    """Seller records whose tier, category, region or name would distort
    commissions or reports, with the commission rate such a seller is charged."""
    name = F.col("seller_name")
    checked = sellers.select(
        "seller_id",
        "tier",
        (~F.coalesce(F.col("tier").isin(*TIER_RATES.keys(), "Bronze"), F.lit(False))).alias("bad_tier"),
        F.col("category").isNull().alias("missing_category"),
        F.col("region").isNull().alias("missing_region"),
        (
            name.isNull()
            | (name == "")
            | F.regexp_like(name, F.lit(r"(?U)^\s|\s\z"))
        ).alias("bad_name"),
        commission_rate_for_tier("tier").alias("effective_commission_rate"),
    )
    return checked.where(
        F.col("bad_tier") | F.col("missing_category") | F.col("missing_region") | F.col("bad_name")
    ).orderBy("seller_id")


def ledger_integrity_audit(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Ledger rows (repeats included) that break a posting rule: a rate that does
    not match the seller's tier, a commission or net payout that does not follow
    from the amounts, or a status that is misspelled or contradicts the net.

    The tier check runs on the distinct (seller_id, commission_rate) pairs of the
    ledger, a pre-aggregated set no larger than a few rows per seller; only the
    pairs whose rate differs from the tier's are matched back to postings, counted
    and broadcast when few, so the ledger is never shuffled. A posting whose pair
    is not among them carries exactly the rate its seller's tier asks for.
    """
    pairs = ledger.select("seller_id", "commission_rate").distinct()
    priced = attach_sellers(pairs, sellers.withColumnRenamed("tier", "_tier"), ["_tier"], how="left")
    wrong = priced.select(
        F.col("seller_id").alias("_sid"),
        F.col("commission_rate").alias("_rate"),
        commission_rate_for_tier("_tier").alias("_expected"),
    ).where(F.col("_rate") != F.col("_expected"))
    wrong = broadcast_if_small(wrong)
    joined = ledger.join(
        wrong,
        ledger["seller_id"].eqNullSafe(wrong["_sid"]) & (ledger["commission_rate"] == wrong["_rate"]),
        "left",
    )
    zero = F.lit(0).cast(MONEY)
    expected_net = (
        F.col("gmv")
        - F.col("commission_amount")
        - F.coalesce(F.col("shipping_fee"), zero)
        - F.coalesce(F.col("refund_amount"), zero)
        + F.coalesce(F.col("discrepancy_amount"), zero)
    ).cast(MONEY)
    checked = joined.select(
        "transaction_id",
        "seller_id",
        "commission_rate",
        F.coalesce(F.col("_expected"), F.col("commission_rate")).alias("expected_rate"),
        F.col("_expected").isNotNull().alias("rate_mismatch"),
        "net_payout",
        expected_net.alias("expected_net_payout"),
        "status",
        (F.col("commission_amount") != commission_amount("gmv", "commission_rate")).alias("commission_mismatch"),
        (
            ~F.col("status").isin(*STATUSES)
            | ((F.col("status") == "On Hold") != (F.col("net_payout") < 0))
        ).alias("status_mismatch"),
    )
    flagged = checked.withColumn("net_mismatch", F.col("net_payout") != F.col("expected_net_payout"))
    return flagged.where(
        F.col("rate_mismatch") | F.col("commission_mismatch") | F.col("net_mismatch") | F.col("status_mismatch")
    ).select(
        "transaction_id", "seller_id", "commission_rate", "expected_rate", "rate_mismatch",
        "commission_mismatch", "net_payout", "expected_net_payout", "net_mismatch", "status",
        "status_mismatch",
    )


def duplicate_postings(ledger: DataFrame) -> DataFrame:
    """Sales posted more than once and the payout paid again by each extra copy."""
    # Copies are equal in all columns; as keys these need no sort, unlike a first value of text.
    grouped = ledger.groupBy("transaction_id", "seller_id", "month", "net_payout").agg(F.count(F.lit(1)).alias("postings"))
    return (
        grouped.where(F.col("postings") > 1)
        .select(
            "transaction_id", "seller_id", "month", "net_payout", "postings",
            (F.col("net_payout") * (F.col("postings") - 1)).cast(TOTAL).alias("extra_payout"),
        )
        .orderBy(F.desc("extra_payout"), "transaction_id")
    )


def orphan_transactions(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Postings whose seller_id is null or names no registered seller.

    The distinct seller ids of the ledger (pre-aggregated) are checked against the
    register first; the orphan ids are counted and broadcast when few, so the
    postings are matched without shuffling the ledger. Postings without a seller
    are selected by a pushed-down null filter and never enter the join.
    """
    ids = ledger.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    orphan_ids = broadcast_if_small(ids.join(sellers.select("seller_id"), on="seller_id", how="left_anti"))
    unknown = ledger.join(orphan_ids, on="seller_id", how="left_semi")
    orphans = ledger.where(F.col("seller_id").isNull()).unionByName(unknown.select(*ledger.columns))
    return orphans.select(
        "transaction_id", "seller_id", "month", "gmv", "net_payout", "status",
        F.when(F.col("seller_id").isNull(), F.lit("missing_seller_id")).otherwise(F.lit("unknown_seller")).alias("reason"),
    )


def sellers_without_transactions(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Registered sellers with no posting under exactly their seller_id."""
    posted_ids = ledger.select("seller_id").where(F.col("seller_id").isNotNull()).distinct()
    return (
        sellers.join(posted_ids, on="seller_id", how="left_anti")
        .select("seller_id", "seller_name", "tier", "category", "onboarding_date")
        .orderBy("seller_id")
    )


def _month_index(month_key):
    return F.substring(month_key, 1, 4).cast("int") * 12 + F.substring(month_key, 6, 2).cast("int")


def late_postings(ledger: DataFrame) -> DataFrame:
    """Postings whose stored month differs from the sale month, and by how much."""
    with_sale = ledger.withColumn("sale_month", sale_month("transaction_date"))
    return with_sale.where(F.col("month") != F.col("sale_month")).select(
        "transaction_id", "seller_id", "transaction_date", "sale_month", "month",
        (_month_index(F.col("month")) - _month_index(F.col("sale_month"))).cast("int").alias("months_late"),
        "net_payout",
    )


def _distinct_deliveries(feed: DataFrame, extra: list[str]) -> DataFrame:
    """One row per (transaction_id, received_at): rows equal in those are copies."""
    return feed.groupBy("transaction_id", "received_at").agg(
        F.count(F.lit(1)).alias("feed_rows"), *[F.first(c).alias(c) for c in extra]
    )


def late_arrivals_by_month(feed: DataFrame) -> DataFrame:
    """Per sale month: deliveries, and how many (and how much GMV) arrived after the
    month had closed in UTC, and the longest delay in days."""
    deliveries = _distinct_deliveries(
        feed.where(F.col("transaction_date").isNotNull()), ["transaction_date", "gmv"]
    )
    arrived = utc_date("received_at")
    marked = deliveries.select(
        sale_month("transaction_date").alias("sale_month"),
        "gmv",
        (F.date_format(arrived, "yyyy-MM") > sale_month("transaction_date")).alias("late"),
        F.datediff(arrived, F.col("transaction_date")).alias("days"),
    )
    grouped = marked.groupBy("sale_month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if("late").cast("bigint").alias("late_deliveries"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("gmv"))), F.lit(0)).cast(TOTAL).alias("late_gmv"),
        F.max(F.when(F.col("late"), F.col("days"))).cast("int").alias("max_days_late"),
    )
    return grouped.select(
        "sale_month", "deliveries", "late_deliveries",
        percent("late_deliveries", "deliveries", num_scale=0, den_scale=0).alias("late_pct"),
        "late_gmv", "max_days_late",
    ).orderBy("sale_month")


def feed_restatements(ledger: DataFrame, feed: DataFrame, sellers: DataFrame) -> DataFrame:
    """Posted sales that the feed restates, old against new payout and status."""
    posted = posted_sales(feed, sellers)
    # Only postings of sales the feed posts are needed: their ids (those of valid
    # deliveries) are counted and broadcast when few, so the ledger is filtered in
    # place instead of shuffled. Repeats are then collapsed by a partial aggregation.
    restated = broadcast_if_small(feed.where(is_valid_delivery()).select("transaction_id").distinct())
    old = ledger.join(restated, on="transaction_id", how="left_semi").groupBy("transaction_id").agg(
        F.max(F.struct("month", "net_payout", "status")).alias("_old")
    ).select(
        "transaction_id",
        F.col("_old.month").alias("ledger_month"),
        F.col("_old.net_payout").alias("ledger_net_payout"),
        F.col("_old.status").alias("ledger_status"),
    )
    new = posted.select(
        "transaction_id", "seller_id",
        F.col("month").alias("new_month"),
        F.col("net_payout").alias("new_net_payout"),
        F.col("status").alias("new_status"),
    )
    both = new.join(old, on="transaction_id", how="inner")
    return (
        both.select(
            "transaction_id", "seller_id", "ledger_month", "new_month", "ledger_net_payout",
            "new_net_payout",
            (F.col("new_net_payout") - F.col("ledger_net_payout")).cast(MONEY).alias("net_change"),
            "ledger_status", "new_status",
        )
        .orderBy(F.desc(F.abs("net_change")), "transaction_id")
    )


def feed_batch_audit(feed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per delivery batch: rows, repeats, invalid deliveries, corrections of earlier
    deliveries, restatements of posted sales and the GMV of valid deliveries.

    Copies are collapsed by a partial aggregation before any shuffle, and each
    sale's first arrival is an aggregate joined back, not a window, so a sale with
    a very large number of rows never has to fit in one task.
    """
    deliveries = _distinct_deliveries(
        feed.withColumn("_valid", is_valid_delivery()), ["batch_id", "gmv", "_valid"]
    )
    first_seen = deliveries.groupBy("transaction_id").agg(F.min("received_at").alias("_first"))
    # The ledger is narrowed to the feed's sales where it is read, and only these are shuffled.
    feed_ids = broadcast_if_small(feed.select("transaction_id").distinct())
    posted_ids = ledger.select("transaction_id").join(feed_ids, on="transaction_id", how="left_semi").distinct().withColumn("_restated", F.lit(True))
    sale_facts = first_seen.join(posted_ids, on="transaction_id", how="left")
    marked = deliveries.join(sale_facts, on="transaction_id", how="inner").withColumn(
        "_correction", F.col("received_at") > F.col("_first")
    )
    return (
        marked.groupBy("batch_id")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.sum("feed_rows").cast("bigint").alias("feed_rows"),
            F.count(F.lit(1)).alias("deliveries"),
            F.count_if(~F.col("_valid")).cast("bigint").alias("invalid_deliveries"),
            F.count_if("_correction").cast("bigint").alias("corrections"),
            F.count_if(F.coalesce(F.col("_restated"), F.lit(False))).cast("bigint").alias("restatements"),
            F.coalesce(F.sum(F.when(F.col("_valid"), F.col("gmv"))), F.lit(0)).cast(TOTAL).alias("valid_gmv"),
        )
        .select(
            "batch_id", "first_received_at", "last_received_at", "feed_rows", "deliveries",
            (F.col("feed_rows") - F.col("deliveries")).alias("repeated_rows"),
            "invalid_deliveries", "corrections", "restatements", "valid_gmv",
        )
        .orderBy("batch_id")
    )
