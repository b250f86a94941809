-- Per seller category totals and rates (DuckDB).
WITH g AS (
  SELECT s.category,
         count(DISTINCT t.seller_id) AS sellers,
         count(*) AS transactions,
         sum(t.gmv) AS total_gmv,
         sum(t.net_payout) AS total_payout,
         sum(t.commission_rate) AS rate_sum,
         sum(t.refund_amount) AS refund_sum,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS discrepancy_count
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY s.category),
u AS (
  SELECT *,
         CAST(rate_sum * 10000 AS HUGEINT) AS rn_, CAST(transactions AS HUGEINT) * 10000 AS rd_,
         CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(total_gmv * 100 AS HUGEINT) AS fd_
  FROM g)
SELECT category, CAST(sellers AS BIGINT) AS sellers, CAST(transactions AS BIGINT) AS transactions,
       CAST(total_gmv AS DECIMAL(38,2)) AS total_gmv,
       CAST(total_payout AS DECIMAL(38,2)) AS total_payout,
       CASE WHEN rd_ <> 0 THEN CAST(sign(rn_) * sign(rd_) * ((abs(rn_) * 20000 + abs(rd_)) // (2 * abs(rd_))) AS DOUBLE) / 100 END AS avg_commission_pct,
       CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct,
       CAST(discrepancy_count AS BIGINT) AS discrepancy_count
FROM u ORDER BY total_gmv DESC, category
