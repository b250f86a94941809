-- Monthly payout summary without the refund total (DuckDB).
WITH m AS (
  SELECT month,
         count(DISTINCT seller_id) AS active_sellers,
         count(*) AS total_transactions,
         sum(gmv) AS total_gmv,
         sum(commission_amount) AS total_commission,
         sum(net_payout) AS total_net_payout,
         count(*) FILTER (WHERE status = 'Discrepancy') AS discrepancy_count,
         sum(CASE WHEN status = 'Discrepancy' THEN abs(coalesce(discrepancy_amount, 0)) ELSE 0 END) AS discrepancy_value
  FROM payout_ledger GROUP BY month),
u AS (SELECT *, CAST(total_net_payout * 100 AS HUGEINT) AS n_, CAST(total_gmv * 100 AS HUGEINT) AS d_ FROM m)
SELECT month, active_sellers, total_transactions,
       CAST(total_gmv AS DECIMAL(38,2)) AS total_gmv,
       CAST(total_commission AS DECIMAL(38,2)) AS total_commission,
       CAST(total_net_payout AS DECIMAL(38,2)) AS total_net_payout,
       CASE WHEN d_ <> 0 THEN CAST(sign(n_) * sign(d_) * ((abs(n_) * 20000 + abs(d_)) // (2 * abs(d_))) AS DOUBLE) / 100 END AS payout_ratio_pct,
       CAST(discrepancy_count AS BIGINT) AS discrepancy_count,
       CAST(discrepancy_value AS DECIMAL(38,2)) AS discrepancy_value
FROM u ORDER BY month
