"""SQL access: the ledger, seller and feed tables as session views, and the ad-hoc
query bank written in Spark SQL against those view names.

The bank's percentages use the same exact rounding as the DataFrame operators
(integer arithmetic on exact totals, halves away from zero), so a query run here
returns the same values as its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_VIEW = "payout_ledger"
SELLERS_VIEW = "sellers"
FEED_VIEW = "sales_feed"


def register_views(
    ledger: DataFrame | None = None,
    sellers: DataFrame | None = None,
    feed: DataFrame | None = None,
) -> list[str]:
    """Register the given tables as temporary views under their fixed names."""
    names = []
    for df, name in ((ledger, LEDGER_VIEW), (sellers, SELLERS_VIEW), (feed, FEED_VIEW)):
        if df is not None:
            df.createOrReplaceTempView(name)
            names.append(name)
    return names


def pct_sql(num: str, den: str, num_scale: int = 2, den_scale: int = 2, digits: int = 2) -> str:
    """SQL for num / den * 100 rounded half away from zero, exact; null if den is 0."""
    exponent = den_scale - num_scale + 2 + digits
    n = f"CAST(CAST({num} AS DECIMAL(38,{num_scale})) * {10**num_scale} AS DECIMAL(38,0))"
    d = f"CAST(CAST({den} AS DECIMAL(38,{den_scale})) * {10**den_scale} AS DECIMAL(38,0))"
    if exponent >= 0:
        n = f"CAST({n} * {10**exponent} AS DECIMAL(38,0))"
    else:
        d = f"CAST({d} * {10**(-exponent)} AS DECIMAL(38,0))"
    units = f"((2 * ABS({n}) + ABS({d})) div (2 * ABS({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{units} ELSE {units} END)"
    return f"(CASE WHEN {d} <> 0 THEN CAST({signed} AS DOUBLE) / {float(10**digits)} END)"


_MONTHLY = f"""
SELECT month,
       COUNT(DISTINCT seller_id) AS active_sellers,
       COUNT(*) AS total_transactions,
       CAST(SUM(gmv) AS DECIMAL(38,2)) AS total_gmv,
       CAST(SUM(commission_amount) AS DECIMAL(38,2)) AS total_commission,
       CAST(SUM(net_payout) AS DECIMAL(38,2)) AS total_net_payout,
       {pct_sql("SUM(net_payout)", "SUM(gmv)")} AS payout_ratio_pct,
       COUNT_IF(status = 'Discrepancy') AS discrepancy_count,
       CAST(SUM(CASE WHEN status = 'Discrepancy' THEN ABS(COALESCE(discrepancy_amount, 0)) ELSE 0 END)
            AS DECIMAL(38,2)) AS discrepancy_value
FROM payout_ledger
GROUP BY month
ORDER BY month
"""

_TOP_SELLERS = f"""
WITH per_seller AS (
  SELECT seller_id, COUNT(*) AS txns, SUM(gmv) AS gmv_sum, SUM(net_payout) AS net_sum,
         COUNT_IF(status = 'Discrepancy') AS disc_count, SUM(refund_amount) AS refund_sum
  FROM payout_ledger WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT p.seller_id, s.seller_name, s.tier, s.category, p.txns,
       CAST(p.gmv_sum AS DECIMAL(38,2)) AS total_gmv,
       CAST(p.net_sum AS DECIMAL(38,2)) AS net_payout,
       p.disc_count,
       {pct_sql("p.refund_sum", "p.gmv_sum")} AS refund_rate_pct
FROM per_seller p JOIN sellers s ON p.seller_id = s.seller_id
ORDER BY total_gmv DESC, p.seller_id
LIMIT :k
"""

_REVIEW_QUEUE = """
SELECT t.transaction_id, t.seller_id, s.seller_name, s.tier, t.month, t.gmv, t.net_payout,
       t.discrepancy_amount,
       CASE WHEN t.discrepancy_amount > 0 THEN 'Overpayment' ELSE 'Underpayment' END AS discrepancy_type,
       ABS(t.discrepancy_amount) AS abs_impact
FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
WHERE t.status = 'Discrepancy'
ORDER BY abs_impact DESC NULLS LAST, t.transaction_id
"""

_CATEGORY_REFUNDS = f"""
WITH per_seller AS (
  SELECT seller_id, COUNT(*) AS txns, SUM(gmv) AS gmv_sum, SUM(refund_amount) AS refund_sum,
         SUM(commission_rate) AS rate_sum, COUNT_IF(status = 'Discrepancy') AS disc
  FROM payout_ledger WHERE seller_id IS NOT NULL GROUP BY seller_id),
per_category AS (
  SELECT s.category, COUNT(*) AS seller_count, SUM(p.txns) AS txns, SUM(p.gmv_sum) AS gmv_sum,
         SUM(p.refund_sum) AS refund_sum, SUM(p.rate_sum) AS rate_sum, SUM(p.disc) AS disc
  FROM per_seller p JOIN sellers s ON p.seller_id = s.seller_id
  GROUP BY s.category)
SELECT category, seller_count, CAST(gmv_sum AS DECIMAL(38,2)) AS total_gmv,
       {pct_sql("refund_sum", "gmv_sum")} AS refund_rate_pct,
       CAST(disc AS BIGINT) AS discrepancy_count,
       {pct_sql("rate_sum", "txns", num_scale=4, den_scale=0)} AS avg_commission_pct
FROM per_category
ORDER BY discrepancy_count DESC, category NULLS LAST
"""

_HIGH_RISK = """
WITH per_seller AS (
  SELECT seller_id,
         3 * COUNT_IF(status = 'Discrepancy') + 2 * COUNT_IF(status = 'On Hold')
           + COUNT_IF(status = 'Pending') AS risk_score,
         COUNT(*) AS total_txns
  FROM payout_ledger WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT p.seller_id, s.seller_name, s.tier, p.risk_score, p.total_txns
FROM per_seller p JOIN sellers s ON p.seller_id = s.seller_id
WHERE p.risk_score > :min_score
ORDER BY p.risk_score DESC, p.seller_id
"""

_GROWTH_PAIRS = f"""
WITH totals AS (
  SELECT month, CAST(SUM(net_payout) AS DECIMAL(38,2)) AS total_payout
  FROM payout_ledger GROUP BY month)
SELECT a.month, a.total_payout, b.total_payout AS prev_payout,
       {pct_sql("a.total_payout - b.total_payout", "b.total_payout")} AS mom_growth_pct
FROM totals a LEFT JOIN totals b ON a.month > b.month
ORDER BY a.month, b.month
"""

_GROWTH_MOM = f"""
WITH totals AS (
  SELECT month, CAST(SUM(net_payout) AS DECIMAL(38,2)) AS total_payout
  FROM payout_ledger GROUP BY month),
paired AS (
  SELECT month, total_payout, LAG(total_payout) OVER (ORDER BY month) AS prev_payout FROM totals)
SELECT month, total_payout, prev_payout,
       {pct_sql("total_payout - prev_payout", "prev_payout")} AS mom_growth_pct
FROM paired
ORDER BY month
"""

# The ad-hoc query bank, by name. Named parameters (:k, :min_score) are bound by
# run_bank_query.
QUERY_BANK = {
    "monthly_discrepancy_tracking": _MONTHLY,
    "top_sellers_by_gmv": _TOP_SELLERS,
    "discrepancy_review_queue": _REVIEW_QUEUE,
    "category_refund_rates": _CATEGORY_REFUNDS,
    "high_risk_sellers": _HIGH_RISK,
    "payout_growth_pairs": _GROWTH_PAIRS,
    "payout_growth_mom": _GROWTH_MOM,
}

BANK_DEFAULTS = {"top_sellers_by_gmv": {"k": 10}, "high_risk_sellers": {"min_score": 10}}


def run_bank_query(spark: SparkSession, name: str, **params) -> DataFrame:
    """Run a query of the bank against the registered views."""
    args = {**BANK_DEFAULTS.get(name, {}), **params}
    return spark.sql(QUERY_BANK[name], args=args or None)
