-- Alerts of the reconciliation run over the merged ledger (DuckDB).
WITH valid AS (
  SELECT * FROM sales_feed
  WHERE transaction_date IS NOT NULL AND seller_id IS NOT NULL AND gmv IS NOT NULL AND gmv >= 0),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC) = 1),
rated AS (
  SELECT l.*,
         CAST(CASE s.tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12 ELSE 0.15 END AS DECIMAL(5,4)) AS commission_rate,
         CAST(l.gmv * 100 AS HUGEINT) * CAST(CASE s.tier WHEN 'Platinum' THEN 800 WHEN 'Gold' THEN 1000 WHEN 'Silver' THEN 1200 ELSE 1500 END AS HUGEINT) AS p_
  FROM latest l LEFT JOIN sellers s ON l.seller_id = s.seller_id),
commissioned AS (
  SELECT *,
         CAST(CAST(p_ // 10000 + CASE WHEN p_ % 10000 > 5000 OR (p_ % 10000 = 5000 AND (p_ // 10000) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS commission_amount
  FROM rated),
netted AS (
  SELECT *,
         CAST(gmv - commission_amount - shipping_fee - coalesce(refund_amount, 0) + coalesce(discrepancy_amount, 0) AS DECIMAL(18,2)) AS net_payout_
  FROM commissioned),
posted AS (
  SELECT transaction_id, seller_id, transaction_date, strftime(transaction_date, '%Y-%m') AS month, gmv,
         commission_rate, commission_amount, shipping_fee,
         CAST(coalesce(refund_amount, 0) AS DECIMAL(18,2)) AS refund_amount,
         CAST(coalesce(discrepancy_amount, 0) AS DECIMAL(18,2)) AS discrepancy_amount,
         net_payout_ AS net_payout,
         CASE WHEN net_payout_ < 0 THEN 'On Hold'
              WHEN coalesce(is_discrepancy, false) THEN 'Discrepancy'
              WHEN coalesce(is_pending, false) THEN 'Pending'
              ELSE 'Processed' END AS status,
         payment_method, is_discrepancy, received_at
  FROM netted),
merged AS (
  SELECT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount,
         shipping_fee, refund_amount, discrepancy_amount, net_payout, status, payment_method
  FROM posted
  UNION ALL
  SELECT DISTINCT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount,
         shipping_fee, refund_amount, discrepancy_amount, net_payout, status, payment_method
  FROM payout_ledger
  WHERE transaction_id NOT IN (SELECT transaction_id FROM posted)),
g AS (
  SELECT t.seller_id,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS d,
         count(*) FILTER (WHERE t.status = 'On Hold') AS h,
         count(*) FILTER (WHERE t.status = 'Pending') AS p,
         sum(t.refund_amount) AS refund_sum, sum(t.gmv) AS gmv_sum
  FROM merged t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
u AS (SELECT *, CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(gmv_sum * 100 AS HUGEINT) AS fd_ FROM g),
r AS (
  SELECT *, CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS rate
  FROM u),
s AS (SELECT *, 3 * d + 2 * h + p + CASE WHEN rate > 8 THEN 5 ELSE 0 END AS score FROM r),
n AS (
  SELECT 0 AS ord, 'HIGH' AS severity, 'Large Discrepancy' AS type,
         CAST(count(*) AS BIGINT) AS n, 'Immediate review required' AS action
  FROM merged t JOIN sellers x ON t.seller_id = x.seller_id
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
