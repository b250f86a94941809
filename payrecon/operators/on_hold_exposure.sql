-- Per posting month: On Hold postings and the amount sellers owe back (DuckDB).
WITH g AS (
  SELECT month,
         count(*) FILTER (WHERE status = 'On Hold') AS on_hold_txns,
         count(DISTINCT seller_id) FILTER (WHERE status = 'On Hold') AS on_hold_sellers,
         coalesce(sum(-net_payout) FILTER (WHERE status = 'On Hold' AND net_payout < 0), 0) AS owed_amount,
         min(net_payout) FILTER (WHERE status = 'On Hold') AS worst_net_payout,
         sum(gmv) AS total_gmv
  FROM payout_ledger GROUP BY month),
u AS (SELECT *, CAST(owed_amount * 100 AS HUGEINT) AS n_, CAST(total_gmv * 100 AS HUGEINT) AS d_ FROM g)
SELECT month, CAST(on_hold_txns AS BIGINT) AS on_hold_txns, CAST(on_hold_sellers AS BIGINT) AS on_hold_sellers,
       CAST(owed_amount AS DECIMAL(38,2)) AS owed_amount, worst_net_payout,
       CASE WHEN d_ <> 0 THEN CAST(sign(n_) * sign(d_) * ((abs(n_) * 20000 + abs(d_)) // (2 * abs(d_))) AS DOUBLE) / 100 END AS owed_pct_of_gmv
FROM u ORDER BY month
