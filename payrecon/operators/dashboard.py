"""Datasets that feed the payout dashboard: headline figures, breakdowns, filtered
discrepancy lists and paged seller profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions import money_sum, percent
from payrecon.operators.joins import attach_sellers
from payrecon.operators.reports import (
    RECONCILIATION_COLUMNS,
    detect_discrepancies,
    seller_totals,
)
from payrecon.schemas import TOTAL


def overview_kpis(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row of headline figures. Ledger totals cover every posting; the
    discrepancy figures count detected discrepancies of registered sellers.

    The ledger is reduced to one row per seller_id before it meets the register,
    and everything is then summed in a single pass.
    """
    return overview_from_seller_partials(ledger.groupBy("seller_id").agg(*overview_partials()), sellers)


def overview_partials() -> list:
    """Per-seller partial aggregates from which the headline figures are summed."""
    detected = (F.col("status") == "Discrepancy") & (F.abs(F.col("discrepancy_amount")) > 0)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.sum("gmv").alias("gmv"),
        F.sum("net_payout").alias("net"),
        F.count_if(detected).alias("disc_rows"),
        F.sum(F.when(detected, F.abs("discrepancy_amount"))).alias("disc_amount"),
    ]


def overview_from_seller_partials(per_seller: DataFrame, sellers: DataFrame) -> DataFrame:
    """Headline figures from one row of :func:`overview_partials` per seller_id."""
    known = sellers.select(F.col("seller_id").alias("_sid"), F.lit(True).alias("_known"))
    marked = per_seller.join(known, per_seller["seller_id"] == known["_sid"], "left")
    matched = F.coalesce(F.col("_known"), F.lit(False))
    return marked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("transactions"),
        F.count("seller_id").alias("active_sellers"),
        F.coalesce(F.sum("gmv"), F.lit(0)).cast(TOTAL).alias("total_gmv"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(TOTAL).alias("total_net_payout"),
        F.coalesce(F.sum(F.when(matched, F.col("disc_rows"))), F.lit(0)).cast("bigint").alias("discrepancy_count"),
        F.coalesce(F.sum(F.when(matched, F.col("disc_amount"))), F.lit(0)).cast(TOTAL).alias("amount_at_risk"),
    )


def ledger_breakdown(ledger: DataFrame, by: str, with_refunds: bool = False) -> DataFrame:
    """Per stored value of ``by`` (null is its own group): transactions, share of all
    postings, GMV, payout, refund rate and average commission.

    The share uses a whole-frame window over the grouped rows, one per value of
    ``by``, never over postings.
    """
    aggs = [
        F.count(F.lit(1)).alias("txns"),
        money_sum("gmv").alias("total_gmv"),
        money_sum("net_payout").alias("total_net_payout"),
        F.sum("refund_amount").alias("_refunds"),
        F.sum(F.col("commission_rate").cast("decimal(20,4)")).alias("_rates"),
    ]
    if with_refunds:
        aggs.append(F.count_if(F.col("refund_amount") > 0).cast("bigint").alias("refunded_txns"))
    grouped = ledger.groupBy(by).agg(*aggs)
    all_rows = F.sum("txns").over(Window.partitionBy())
    cols = [
        by,
        "txns",
        percent(F.col("txns"), all_rows, num_scale=0, den_scale=0).alias("share_pct"),
        "total_gmv",
        "total_net_payout",
    ]
    if with_refunds:
        cols.append(F.col("_refunds").cast(TOTAL).alias("total_refunds"))
    cols.append(percent("_refunds", "total_gmv").alias("refund_rate_pct"))
    if with_refunds:
        cols.append("refunded_txns")
    cols.append(percent("_rates", "txns", num_scale=4, den_scale=0).alias("avg_commission_pct"))
    return grouped.select(*cols)


def status_breakdown(ledger: DataFrame) -> DataFrame:
    return ledger_breakdown(ledger, "status").orderBy(F.desc("txns"), F.asc_nulls_last("status"))


def payment_method_breakdown(ledger: DataFrame) -> DataFrame:
    return ledger_breakdown(ledger, "payment_method").orderBy(F.desc("txns"), F.asc_nulls_last("payment_method"))


def monthly_refund_rate(ledger: DataFrame) -> DataFrame:
    return ledger_breakdown(ledger, "month", with_refunds=True).orderBy("month")


def tier_summary(ledger: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller tier as stored (null is its own group): registered sellers, and the
    activity of their postings. A tier without postings shows zeros and null rates."""
    registered = sellers.groupBy("tier").agg(F.count(F.lit(1)).alias("registered_sellers"))
    active = (
        attach_sellers(seller_totals(ledger), sellers, ["tier"])
        .groupBy("tier")
        .agg(
            F.count(F.lit(1)).alias("active_sellers"),
            F.sum("txns").alias("txns"),
            F.sum("gmv_sum").alias("gmv"),
            F.sum("net_sum").alias("net"),
            F.sum("refund_sum").alias("refunds"),
            F.sum("rate_sum").alias("rates"),
        )
        .withColumnRenamed("tier", "_tier")
    )
    joined = registered.join(active, registered["tier"].eqNullSafe(active["_tier"]), "left")
    return joined.select(
        "tier",
        "registered_sellers",
        F.coalesce(F.col("active_sellers"), F.lit(0)).cast("bigint").alias("active_sellers"),
        F.coalesce(F.col("txns"), F.lit(0)).cast("bigint").alias("txns"),
        F.coalesce(F.col("gmv"), F.lit(0)).cast(TOTAL).alias("total_gmv"),
        F.coalesce(F.col("net"), F.lit(0)).cast(TOTAL).alias("total_net_payout"),
        percent("refunds", "gmv").alias("refund_rate_pct"),
        percent("rates", "txns", num_scale=4, den_scale=0).alias("avg_commission_pct"),
    ).orderBy(F.desc("registered_sellers"), F.asc_nulls_last("tier"))


def discrepancies_by_type(ledger: DataFrame, sellers: DataFrame, discrepancy_type: str = "Overpayment") -> DataFrame:
    """Detected discrepancies (threshold 0) of one type: Overpayment or Underpayment."""
    if discrepancy_type not in ("Overpayment", "Underpayment"):
        raise ValueError("discrepancy_type must be 'Overpayment' or 'Underpayment'")
    sign_filter = F.col("discrepancy_amount") > 0 if discrepancy_type == "Overpayment" else F.col("discrepancy_amount") < 0
    return detect_discrepancies(ledger.where(sign_filter), sellers, threshold=0)


def browse(
    df: DataFrame,
    filters: dict | None = None,
    search: str = "",
    search_columns: tuple[str, ...] = (),
    sort_by: str | None = None,
    descending: bool = True,
    page: int = 1,
    page_size: int = 25,
    key: str | None = None,
) -> DataFrame:
    """Filter, search, sort and page a report the way the dashboard does.

    ``filters`` keeps rows whose columns equal the given values exactly; ``search``
    (trimmed, case-insensitive) keeps rows where any of ``search_columns`` contains
    it; rows are ordered by ``sort_by`` with nulls last, then by ``key``; page
    numbers start at 1.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    out = df
    for column, value in (filters or {}).items():
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    needle = (search or "").strip(" ")
    if needle and search_columns:
        lowered = F.lower(F.lit(needle))
        cond = None
        for c in search_columns:
            hit = F.coalesce(F.lower(F.col(c)).contains(lowered), F.lit(False))
            cond = hit if cond is None else cond | hit
        out = out.where(cond)
    order = []
    if sort_by:
        order.append(F.desc_nulls_last(sort_by) if descending else F.asc_nulls_last(sort_by))
    if key:
        order.append(F.asc(key))
    if order:
        out = out.orderBy(*order)
    return out.offset((page - 1) * page_size).limit(page_size)


def seller_profiles_page(
    reconciliation: DataFrame,
    tier: str | None = None,
    search: str = "",
    sort_by: str = "total_gmv",
    descending: bool = True,
    page: int = 1,
    page_size: int = 25,
) -> DataFrame:
    """One page of seller reconciliation rows, filtered by tier and searched by name
    or id."""
    if sort_by not in RECONCILIATION_COLUMNS:
        raise ValueError(f"cannot sort seller profiles by {sort_by!r}")
    return browse(
        reconciliation,
        filters={"tier": tier},
        search=search,
        search_columns=("seller_name", "seller_id"),
        sort_by=sort_by,
        descending=descending,
        page=page,
        page_size=page_size,
        key="seller_id",
    )


def approx_active_sellers_by_month(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Monthly active sellers estimated with HyperLogLog++ (one aggregate, no
    distinct shuffle), with exact transaction counts and GMV."""
    return (
        ledger.groupBy("month")
        .agg(
            F.approx_count_distinct("seller_id", rsd=relative_error).cast("bigint").alias("active_sellers_approx"),
            F.count(F.lit(1)).alias("total_transactions"),
            money_sum("gmv").alias("total_gmv"),
        )
        .orderBy("month")
    )
