-- Ledger rows posted from the latest valid delivery of each sale (DuckDB).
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
  FROM netted)
SELECT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount,
       shipping_fee, refund_amount, discrepancy_amount, net_payout, status, payment_method
FROM posted
