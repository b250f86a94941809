"""The reconciliation reports over a posted ledger.

Seller-level reports aggregate the ledger per ``seller_id`` first and join the
seller register afterwards: partial aggregation collapses even a seller holding a
third of all rows before the shuffle, and the join then works on one row per
seller instead of one row per posting.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions import count_status, discrepancy_value, money_sum, percent
from payrecon.operators.joins import attach_sellers
from payrecon.schemas import TOTAL

# Risk score weights per status and the refund-rate term, and the right-closed
# score bands of the risk tiers.
RISK_WEIGHTS = {"Discrepancy": 3, "On Hold": 2, "Pending": 1}
REFUND_POINTS = 5
REFUND_LIMIT = 8
RISK_BANDS = ((-1, 3, "Low"), (3, 8, "Medium"), (8, 15, "High"), (15, 999, "Critical"))
RISK_TIERS = tuple(label for _, _, label in RISK_BANDS)
DISCREPANCY_LIMIT = 400


class RiskSettings(NamedTuple):
    """What decides a seller's risk score and tier, and which amounts raise an alert."""

    weights: dict = RISK_WEIGHTS
    refund_points: int = REFUND_POINTS
    refund_limit: float = REFUND_LIMIT
    discrepancy_limit: float = DISCREPANCY_LIMIT
    bands: tuple = RISK_BANDS


RECONCILIATION_COLUMNS = [
    "seller_id", "seller_name", "tier", "category", "region", "total_txns", "total_gmv",
    "total_payout", "avg_commission_pct", "refund_rate_pct", "discrepancies",
    "discrepancy_value", "on_hold_txns", "pending_txns", "risk_score", "risk_tier",
]

DISCREPANCY_COLUMNS = [
    "transaction_id", "seller_id", "seller_name", "tier", "category", "region", "month",
    "transaction_date", "gmv", "commission_amount", "refund_amount", "net_payout",
    "discrepancy_amount", "discrepancy_type", "abs_discrepancy",
]


def monthly_payout_summary(ledger: DataFrame) -> DataFrame:
    """Per stored posting month: active sellers, transactions, money totals, payout
    ratio and discrepancies. No join, so postings of unknown sellers count."""
    return (
        ledger.groupBy("month")
        .agg(
            F.count_distinct("seller_id").alias("active_sellers"),
            F.count(F.lit(1)).alias("total_transactions"),
            money_sum("gmv").alias("total_gmv"),
            money_sum("commission_amount").alias("total_commission"),
            money_sum("refund_amount").alias("total_refunds"),
            money_sum("net_payout").alias("total_net_payout"),
            count_status("Discrepancy").alias("discrepancy_count"),
            discrepancy_value().alias("discrepancy_value"),
        )
        .withColumn("payout_ratio_pct", percent("total_net_payout", "total_gmv"))
        .select(
            "month", "active_sellers", "total_transactions", "total_gmv", "total_commission",
            "total_refunds", "total_net_payout", "payout_ratio_pct", "discrepancy_count",
            "discrepancy_value",
        )
        .orderBy("month")
    )


def monthly_summary_from_partials(partials: DataFrame) -> DataFrame:
    """The monthly payout summary from one partial row per (month, seller_id)."""
    return (
        partials.groupBy("month")
        .agg(
            F.count("seller_id").alias("active_sellers"),
            F.sum("rows").cast("bigint").alias("total_transactions"),
            F.sum("gmv").cast(TOTAL).alias("total_gmv"),
            F.sum("commission").cast(TOTAL).alias("total_commission"),
            F.sum("refunds").cast(TOTAL).alias("total_refunds"),
            F.sum("net").cast(TOTAL).alias("total_net_payout"),
            F.sum("discrepancies").cast("bigint").alias("discrepancy_count"),
            F.sum("discrepancy_value").cast(TOTAL).alias("discrepancy_value"),
        )
        .select(
            "month", "active_sellers", "total_transactions", "total_gmv", "total_commission",
            "total_refunds", "total_net_payout",
            percent("total_net_payout", "total_gmv").alias("payout_ratio_pct"),
            "discrepancy_count", "discrepancy_value",
        )
        .orderBy("month")
    )


def discrepancy_type(amount: Column | str = "discrepancy_amount") -> Column:
    """Overpayment when the seller was paid too much (amount above 0), else Underpayment."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.when(a > 0, F.lit("Overpayment")).otherwise(F.lit("Underpayment"))


def detect_discrepancies(ledger: DataFrame, sellers: DataFrame, threshold=0, ordered: bool = True) -> DataFrame:
    """Discrepancy postings whose |amount| is strictly above ``threshold``, with the
    seller's attributes and an over/under label, largest first if ``ordered``."""
    flagged = ledger.where(
        (F.col("status") == "Discrepancy") & (F.abs(F.col("discrepancy_amount")) > F.lit(threshold))
    )
    found = (
        attach_sellers(flagged, sellers, ["seller_name", "tier", "category", "region"])
        .withColumn("discrepancy_type", discrepancy_type())
        .withColumn("abs_discrepancy", F.abs("discrepancy_amount"))
        .select(*DISCREPANCY_COLUMNS)
    )
    return found.orderBy(F.desc("abs_discrepancy"), "transaction_id") if ordered else found


def seller_totals(ledger: DataFrame, *periods: str) -> DataFrame:
    """Partial totals per seller, and per value of ``periods`` if given (rows with a
    null seller_id dropped).

    Every seller-level report derives from these columns; Catalyst prunes the ones
    a report does not use.
    """
    return (
        ledger.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", *periods)
        .agg(
            F.count(F.lit(1)).alias("txns"),
            F.sum("gmv").alias("gmv_sum"),
            F.sum("net_payout").alias("net_sum"),
            F.sum(F.col("commission_rate").cast("decimal(20,4)")).alias("rate_sum"),
            F.sum("refund_amount").alias("refund_sum"),
            count_status("Discrepancy").alias("discrepancies"),
            discrepancy_value().alias("discrepancy_value"),
            count_status("On Hold").alias("on_hold_txns"),
            count_status("Pending").alias("pending_txns"),
        )
    )


def with_risk_score(recon: DataFrame, weights=None, refund_points=REFUND_POINTS, refund_limit=REFUND_LIMIT) -> DataFrame:
    """Weighted status counts plus a fixed penalty when the rounded refund rate is
    above the limit (a null rate adds nothing)."""
    w = RISK_WEIGHTS if weights is None else weights
    score = (
        F.col("discrepancies") * w["Discrepancy"]
        + F.col("on_hold_txns") * w["On Hold"]
        + F.col("pending_txns") * w["Pending"]
        + F.when(F.col("refund_rate_pct") > F.lit(float(refund_limit)), F.lit(refund_points)).otherwise(F.lit(0))
    )
    return recon.withColumn("risk_score", score.cast("bigint"))


def risk_tier(score: Column | str = "risk_score", bands=RISK_BANDS) -> Column:
    """Right-closed bands (low, high]; a score outside every band gets no tier."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for low, high, label in bands:
        cond = s > F.lit(low)
        if high is not None:
            cond = cond & (s <= F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def with_risk_tier(recon: DataFrame, bands=RISK_BANDS) -> DataFrame:
    return recon.withColumn("risk_tier", risk_tier("risk_score", bands))


def seller_figures(ledger: DataFrame, sellers: DataFrame, *periods: str) -> DataFrame:
    """Per registered seller with postings (and per period): totals, commission and
    refund rates and status counts."""
    return figures_from_totals(seller_totals(ledger, *periods), sellers, *periods)


def figures_from_totals(totals: DataFrame, sellers: DataFrame, *periods: str) -> DataFrame:
    """``seller_figures`` from rows like those of ``seller_totals``."""
    return attach_sellers(totals, sellers, ["seller_name", "tier", "category", "region"]).select(
        *periods, "seller_id", "seller_name", "tier", "category", "region",
        F.col("txns").alias("total_txns"),
        F.col("gmv_sum").cast(TOTAL).alias("total_gmv"),
        F.col("net_sum").cast(TOTAL).alias("total_payout"),
        percent("rate_sum", "txns", num_scale=4, den_scale=0).alias("avg_commission_pct"),
        percent("refund_sum", "gmv_sum").alias("refund_rate_pct"),
        "discrepancies", "discrepancy_value", "on_hold_txns", "pending_txns",
    )


def with_risk(figures: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """Adds the risk score and the risk tier under ``settings``."""
    scored = with_risk_score(figures, settings.weights, settings.refund_points, settings.refund_limit)
    return with_risk_tier(scored, settings.bands)


def seller_reconciliation(
    ledger: DataFrame, sellers: DataFrame, settings: RiskSettings = RiskSettings(), ordered: bool = True
) -> DataFrame:
    """Per registered seller with postings: totals, commission and refund rates,
    status counts, risk score and risk tier; largest GMV first if ``ordered``."""
    return reconciliation_from_totals(seller_totals(ledger), sellers, settings, ordered)


def reconciliation_from_totals(
    totals: DataFrame, sellers: DataFrame, settings: RiskSettings = RiskSettings(), ordered: bool = True
) -> DataFrame:
    """``seller_reconciliation`` from rows like those of ``seller_totals``."""
    recon = with_risk(figures_from_totals(totals, sellers), settings).select(*RECONCILIATION_COLUMNS)
    return recon.orderBy(F.desc("total_gmv"), "seller_id") if ordered else recon


def seller_risk_changes(ledger: DataFrame, sellers: DataFrame, settings: RiskSettings = RiskSettings()) -> DataFrame:
    """Sellers whose risk tier differs from that of the calendar quarter before.

    A seller is scored on the sales dated in each quarter. Quarters without a sale have no
    score, and neither they nor the quarters after them count as a change. A score above
    all bands has no tier, which differs from every named one.
    """
    quarter = (F.year("transaction_date") * 4 + F.quarter("transaction_date") - 1).alias("quarter_number")
    scored = with_risk(seller_figures(ledger.select("*", quarter), sellers, "quarter_number"), settings)
    by_quarter = Window.partitionBy("seller_id").orderBy("quarter_number")
    before = F.lag(F.struct("quarter_number", "risk_score", "risk_tier")).over(by_quarter)
    changed = scored.withColumn("before", before).where(
        (F.col("before.quarter_number") == F.col("quarter_number") - 1) & ~F.col("before.risk_tier").eqNullSafe(F.col("risk_tier"))
    )
    return changed.select(
        "seller_id", F.expr("concat(quarter_number div 4, '-Q', quarter_number % 4 + 1)").alias("quarter"), "seller_name", "category",
        F.col("before.risk_score").alias("previous_score"), F.col("before.risk_tier").alias("previous_tier"), "risk_score", "risk_tier",
    ).orderBy("quarter", F.desc("risk_score"), "seller_id")


def period_seller_reconciliation(ledger: DataFrame, sellers: DataFrame, start="2024-07-01", end="2024-09-30") -> DataFrame:
    """seller_reconciliation over postings whose sale date lies in [start, end]."""
    in_period = ledger.where(
        (F.col("transaction_date") >= F.lit(start).cast("date")) & (F.col("transaction_date") <= F.lit(end).cast("date"))
    )
    return seller_reconciliation(in_period, sellers)


def _category_rollup(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    return attach_sellers(totals, sellers, ["category"]).groupBy("category").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("txns").cast("bigint").alias("transactions"),
        F.sum("gmv_sum").cast(TOTAL).alias("total_gmv"),
        F.sum("net_sum").cast(TOTAL).alias("total_payout"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("refund_sum").alias("refund_sum"),
        F.sum("discrepancies").cast("bigint").alias("discrepancy_count"),
    )


def category_performance(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller category (as stored; null is its own group): sellers with postings,
    transactions, GMV, payout, average commission, refund rate, discrepancies."""
    return categories_from_totals(seller_totals(ledger), sellers)


def categories_from_totals(totals: DataFrame, sellers: DataFrame) -> DataFrame:
    """``category_performance`` from rows like those of ``seller_totals``."""
    return (
        _category_rollup(totals, sellers)
        .select(
            "category", "sellers", "transactions", "total_gmv", "total_payout",
            percent("rate_sum", "transactions", num_scale=4, den_scale=0).alias("avg_commission_pct"),
            percent("refund_sum", "total_gmv").alias("refund_rate_pct"),
            "discrepancy_count",
        )
        .orderBy(F.desc("total_gmv"), F.asc_nulls_last("category"))
    )


def category_refund_rates(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Refund rate, discrepancy count and average commission per category, ranked by
    discrepancies."""
    return (
        _category_rollup(seller_totals(ledger), sellers)
        .select(
            "category",
            F.col("sellers").alias("seller_count"),
            "total_gmv",
            percent("refund_sum", "total_gmv").alias("refund_rate_pct"),
            "discrepancy_count",
            percent("rate_sum", "transactions", num_scale=4, den_scale=0).alias("avg_commission_pct"),
        )
        .orderBy(F.desc("discrepancy_count"), F.asc_nulls_last("category"))
    )


def amount_at_risk(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row: number and total |amount| of detected discrepancies (threshold 0)."""
    detected = ledger.where(
        (F.col("status") == "Discrepancy") & (F.abs(F.col("discrepancy_amount")) > 0)
    ).join(sellers.select("seller_id"), on="seller_id", how="left_semi")
    return detected.agg(
        F.count(F.lit(1)).alias("discrepancy_rows"),
        F.coalesce(F.sum(F.abs("discrepancy_amount")), F.lit(0)).cast(TOTAL).alias("amount_at_risk"),
    )


def discrepancy_totals(discrepancies: DataFrame) -> DataFrame:
    """One row: number of rows and total ``abs_discrepancy`` of a discrepancy queue
    (0.00 when it is empty)."""
    return discrepancies.agg(
        F.count(F.lit(1)).alias("discrepancy_rows"),
        F.coalesce(F.sum("abs_discrepancy"), F.lit(0)).cast(TOTAL).alias("amount_at_risk"),
    )


def category_digest(categories: DataFrame) -> DataFrame:
    """The four columns of the category report shown in the run summary."""
    return categories.select("category", "total_gmv", "refund_rate_pct", "discrepancy_count")


def risk_breakdown(reconciliation: DataFrame) -> DataFrame:
    """Exactly four rows: sellers per risk tier (0 when none), most sellers first,
    ties in tier order. Sellers without a tier are not counted."""
    counts = reconciliation.agg(
        *[F.count_if(F.col("risk_tier") == F.lit(t)).alias(f"n{i}") for i, t in enumerate(RISK_TIERS)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(t).alias("risk_tier"), F.col(f"n{i}").cast("bigint").alias("sellers"), F.lit(i).alias("ordinal"))
            for i, t in enumerate(RISK_TIERS)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .orderBy(F.desc("sellers"), "ordinal")
        .select("risk_tier", "sellers")
    )


def seller_monthly_payout(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Monthly payout statement per registered seller and stored month."""
    per_month = (
        ledger.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("txns"),
            money_sum("gmv").alias("total_gmv"),
            money_sum("commission_amount").alias("total_commission"),
            money_sum("shipping_fee").alias("total_shipping"),
            money_sum("refund_amount").alias("total_refunds"),
            money_sum("net_payout").alias("total_net_payout"),
            count_status("Processed").alias("processed_txns"),
            count_status("Pending").alias("pending_txns"),
            count_status("Discrepancy").alias("discrepancy_txns"),
            count_status("On Hold").alias("on_hold_txns"),
        )
    )
    return (
        attach_sellers(per_month, sellers, ["seller_name", "tier"])
        .select(
            "seller_id", "seller_name", "tier", "month", "txns", "total_gmv", "total_commission",
            "total_shipping", "total_refunds", "total_net_payout", "processed_txns",
            "pending_txns", "discrepancy_txns", "on_hold_txns",
        )
        .orderBy("seller_id", "month")
    )


def report_tie_out(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row tying ledger totals to what the seller join keeps and leaves out."""
    per_seller = ledger.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("gmv").alias("gmv"),
        F.sum("net_payout").alias("net"),
    )
    known = sellers.select(F.col("seller_id").alias("_sid"), F.lit(True).alias("_known"))
    marked = per_seller.join(known, per_seller["seller_id"] == known["_sid"], "left")
    matched = F.coalesce(F.col("_known"), F.lit(False))

    def total(c: str, cond: Column | None = None) -> Column:
        v = F.col(c) if cond is None else F.when(cond, F.col(c))
        return F.coalesce(F.sum(v), F.lit(0))

    return marked.agg(
        total("rows").cast("bigint").alias("ledger_rows"),
        total("gmv").cast(TOTAL).alias("ledger_gmv"),
        total("net").cast(TOTAL).alias("ledger_net_payout"),
        total("rows", matched).cast("bigint").alias("matched_rows"),
        total("gmv", matched).cast(TOTAL).alias("matched_gmv"),
        total("net", matched).cast(TOTAL).alias("matched_net_payout"),
        total("rows", ~matched).cast("bigint").alias("orphan_rows"),
        total("gmv", ~matched).cast(TOTAL).alias("orphan_gmv"),
        total("net", ~matched).cast(TOTAL).alias("orphan_net_payout"),
    )
