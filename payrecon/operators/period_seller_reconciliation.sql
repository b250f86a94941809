-- Per-seller reconciliation over sales dated 2024-07-01 to 2024-09-30 (DuckDB).
WITH g AS (
  SELECT t.seller_id,
         count(*) AS total_txns,
         sum(t.gmv) AS total_gmv,
         sum(t.net_payout) AS total_payout,
         sum(t.commission_rate) AS rate_sum,
         sum(t.refund_amount) AS refund_sum,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS discrepancies,
         sum(CASE WHEN t.status = 'Discrepancy' THEN abs(coalesce(t.discrepancy_amount, 0)) ELSE 0 END) AS discrepancy_value,
         count(*) FILTER (WHERE t.status = 'On Hold') AS on_hold_txns,
         count(*) FILTER (WHERE t.status = 'Pending') AS pending_txns
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  WHERE t.transaction_date BETWEEN DATE '2024-07-01' AND DATE '2024-09-30'
  GROUP BY t.seller_id),
u AS (
  SELECT *,
         CAST(rate_sum * 10000 AS HUGEINT) AS rn_, CAST(total_txns AS HUGEINT) * 10000 AS rd_,
         CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(total_gmv * 100 AS HUGEINT) AS fd_
  FROM g),
p AS (
  SELECT *,
         CASE WHEN rd_ <> 0 THEN CAST(sign(rn_) * sign(rd_) * ((abs(rn_) * 20000 + abs(rd_)) // (2 * abs(rd_))) AS DOUBLE) / 100 END AS avg_commission_pct,
         CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct
  FROM u),
r AS (
  SELECT *, CAST(3 * discrepancies + 2 * on_hold_txns + pending_txns
                 + CASE WHEN refund_rate_pct > 8 THEN 5 ELSE 0 END AS BIGINT) AS risk_score
  FROM p)
SELECT r.seller_id, s.seller_name, s.tier, s.category, s.region,
       CAST(r.total_txns AS BIGINT) AS total_txns,
       CAST(r.total_gmv AS DECIMAL(38,2)) AS total_gmv,
       CAST(r.total_payout AS DECIMAL(38,2)) AS total_payout,
       r.avg_commission_pct, r.refund_rate_pct,
       CAST(r.discrepancies AS BIGINT) AS discrepancies,
       CAST(r.discrepancy_value AS DECIMAL(38,2)) AS discrepancy_value,
       CAST(r.on_hold_txns AS BIGINT) AS on_hold_txns,
       CAST(r.pending_txns AS BIGINT) AS pending_txns,
       r.risk_score,
       CASE WHEN r.risk_score BETWEEN 0 AND 3 THEN 'Low'
            WHEN r.risk_score BETWEEN 4 AND 8 THEN 'Medium'
            WHEN r.risk_score BETWEEN 9 AND 15 THEN 'High'
            WHEN r.risk_score BETWEEN 16 AND 999 THEN 'Critical' END AS risk_tier
FROM r JOIN sellers s ON r.seller_id = s.seller_id
ORDER BY total_gmv DESC, r.seller_id
