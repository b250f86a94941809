-- The ten sellers with the highest GMV (DuckDB).
WITH g AS (
  SELECT t.seller_id, count(*) AS txns, sum(t.gmv) AS total_gmv, sum(t.net_payout) AS net_payout,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS disc_count, sum(t.refund_amount) AS refund_sum
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
u AS (SELECT *, CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(total_gmv * 100 AS HUGEINT) AS fd_ FROM g)
SELECT u.seller_id, s.seller_name, s.tier, s.category, CAST(u.txns AS BIGINT) AS txns,
       CAST(u.total_gmv AS DECIMAL(38,2)) AS total_gmv,
       CAST(u.net_payout AS DECIMAL(38,2)) AS net_payout,
       CAST(u.disc_count AS BIGINT) AS disc_count,
       CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct
FROM u JOIN sellers s ON u.seller_id = s.seller_id
ORDER BY total_gmv DESC, u.seller_id
LIMIT 10
