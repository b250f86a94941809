-- Alerts of the reconciliation run over the posted ledger (DuckDB).
WITH
g AS (
  SELECT t.seller_id,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS d,
         count(*) FILTER (WHERE t.status = 'On Hold') AS h,
         count(*) FILTER (WHERE t.status = 'Pending') AS p,
         sum(t.refund_amount) AS refund_sum, sum(t.gmv) AS gmv_sum
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
u AS (SELECT *, CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(gmv_sum * 100 AS HUGEINT) AS fd_ FROM g),
r AS (
  SELECT *, CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS rate
  FROM u),
s AS (SELECT *, 3 * d + 2 * h + p + CASE WHEN rate > 8 THEN 5 ELSE 0 END AS score FROM r),
n AS (
  SELECT 0 AS ord, 'HIGH' AS severity, 'Large Discrepancy' AS type,
         CAST(count(*) AS BIGINT) AS n, 'Immediate review required' AS action
  FROM payout_ledger t JOIN sellers x ON t.seller_id = x.seller_id
  WHERE t.status = 'Discrepancy' AND abs(t.discrepancy_amount) > 400
  UNION ALL
  SELECT 1, 'CRITICAL', 'Seller Risk', CAST(count(*) FILTER (WHERE score BETWEEN 16 AND 999) AS BIGINT), 'Escalate to Channel Lead' FROM s
  UNION ALL
  SELECT 2, 'MEDIUM', 'High Refund Rate', CAST(count(*) FILTER (WHERE rate > 8) AS BIGINT), 'Review return policies' FROM s)
SELECT severity, type,
       CASE ord WHEN 0 THEN n || ' transactions with discrepancy > ₹400'
                WHEN 1 THEN n || ' sellers flagged as Critical risk'
                ELSE n || ' sellers with refund rate > 8%' END AS message,
       action
FROM n WHERE n > 0 ORDER BY ord
