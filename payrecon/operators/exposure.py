"""Follow-up views for payout operations: money sellers owe back, sellers whose
refunds stand out in their category, and how long payouts have been waiting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrecon.functions import money_sum, percent, status_is
from payrecon.operators.joins import attach_sellers
from payrecon.operators.reports import seller_totals
from payrecon.schemas import TOTAL

# Age bands of waiting payouts, in days since the sale: (label, first day, last day).
AGE_BANDS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("91+", 91, None))


def on_hold_exposure(ledger: DataFrame) -> DataFrame:
    """Per stored month: On Hold postings, the sellers behind them and the amount
    sellers owe back (the negative net payouts held), also as a share of GMV.

    Every month of the ledger appears, with zeros when nothing is on hold.
    """
    held = status_is("On Hold")
    owed = F.when(held & (F.col("net_payout") < 0), -F.col("net_payout"))
    grouped = ledger.groupBy("month").agg(
        F.count_if(held).cast("bigint").alias("on_hold_txns"),
        F.count_distinct(F.when(held, F.col("seller_id"))).alias("on_hold_sellers"),
        F.coalesce(F.sum(owed), F.lit(0)).cast(TOTAL).alias("owed_amount"),
        F.min(F.when(held, F.col("net_payout"))).alias("worst_net_payout"),
        money_sum("gmv").alias("total_gmv"),
    )
    return grouped.select(
        "month", "on_hold_txns", "on_hold_sellers", "owed_amount", "worst_net_payout",
        percent("owed_amount", "total_gmv").alias("owed_pct_of_gmv"),
    ).orderBy("month")


def seller_refund_outliers(ledger: DataFrame, sellers: DataFrame, margin_points: float = 5.0) -> DataFrame:
    """Registered sellers whose refund rate exceeds their category's by more than
    ``margin_points`` percentage points (both rates rounded as in the reports).

    Category rates are summed from per-seller totals; the small per-category frame
    is joined back on the category, a join adaptive execution broadcasts once it
    has measured it.
    """
    per_seller = attach_sellers(seller_totals(ledger), sellers, ["seller_name", "category"])
    per_category = per_seller.groupBy("category").agg(
        F.sum("refund_sum").alias("_cat_refunds"), F.sum("gmv_sum").alias("_cat_gmv")
    ).withColumnRenamed("category", "_category")
    joined = per_seller.join(per_category, per_seller["category"].eqNullSafe(per_category["_category"]), "inner")
    rated = joined.select(
        "seller_id", "seller_name", "category",
        F.col("gmv_sum").cast(TOTAL).alias("total_gmv"),
        percent("refund_sum", "gmv_sum").alias("refund_rate_pct"),
        percent("_cat_refunds", "_cat_gmv").alias("category_refund_rate_pct"),
    )
    # Both rates carry two decimals; subtracting them as decimals keeps the margin
    # test exact (13.27 - 8.27 is 5.00, not 5.000000000000001).
    excess = (
        F.col("refund_rate_pct").cast("decimal(20,2)") - F.col("category_refund_rate_pct").cast("decimal(20,2)")
    ).cast("double")
    return (
        rated.withColumn("excess_points", excess)
        .where(F.col("excess_points") > F.lit(float(margin_points)))
        .orderBy(F.desc("excess_points"), "seller_id")
    )


def pending_payout_aging(ledger: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Pending and On Hold postings by age band since the sale, as of ``as_of``
    (default: the latest sale date in the ledger, one scalar read first)."""
    if as_of is None:
        latest = ledger.agg(F.max("transaction_date").alias("d")).first()["d"]
        as_of = latest or dt.date.today()
    waiting = ledger.where(F.col("status").isin("Pending", "On Hold")).withColumn(
        "age_days", F.datediff(F.lit(as_of), F.col("transaction_date"))
    )
    band = None
    for label, low, high in AGE_BANDS:
        cond = F.col("age_days") >= low if high is None else F.col("age_days").between(low, high)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    order = None
    for i, (label, _, _) in enumerate(AGE_BANDS):
        order = F.when(F.col("age_band") == label, F.lit(i)) if order is None else order.when(F.col("age_band") == label, F.lit(i))
    return (
        waiting.withColumn("age_band", band.otherwise(F.lit("future")))
        .groupBy("status", "age_band")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.count_distinct("seller_id").alias("sellers"),
            money_sum("net_payout").alias("total_net_payout"),
        )
        .withColumn("as_of", F.lit(as_of))
        .orderBy("status", order.otherwise(F.lit(len(AGE_BANDS))))
        .select("as_of", "status", "age_band", "txns", "sellers", "total_net_payout")
    )
