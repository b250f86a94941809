-- The ledger's figures after each month's deliveries, and what these changed (DuckDB).
WITH months AS (
  SELECT m, coalesce(lag(m) OVER (ORDER BY m), '') AS previous
  FROM (SELECT DISTINCT strftime(received_at, '%Y-%m') AS m FROM sales_feed)),
latest AS (
  SELECT m, f.* FROM months JOIN sales_feed f ON strftime(f.received_at, '%Y-%m') <= m
  WHERE transaction_date IS NOT NULL AND seller_id IS NOT NULL AND gmv IS NOT NULL AND gmv >= 0
  QUALIFY row_number() OVER (PARTITION BY m, transaction_id ORDER BY received_at DESC) = 1),
rated AS (
  SELECT l.*, CAST(CASE s.tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12 ELSE 0.15 END AS DECIMAL(5,4)) AS rate,
         CAST(l.gmv * 100 AS HUGEINT) * CASE s.tier WHEN 'Platinum' THEN 800 WHEN 'Gold' THEN 1000 WHEN 'Silver' THEN 1200 ELSE 1500 END AS p_
  FROM latest l LEFT JOIN sellers s ON l.seller_id = s.seller_id),
netted AS (
  SELECT *, CAST(CAST(p_ // 10000 + CASE WHEN p_ % 10000 > 5000 OR (p_ % 10000 = 5000 AND (p_ // 10000) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS commission,
         CAST(gmv - commission - shipping_fee - coalesce(refund_amount, 0) + coalesce(discrepancy_amount, 0) AS DECIMAL(18,2)) AS net
  FROM rated),
posted AS (
  SELECT m, transaction_id, seller_id, transaction_date, strftime(transaction_date, '%Y-%m') AS month, gmv, rate, commission, shipping_fee,
         CAST(coalesce(refund_amount, 0) AS DECIMAL(18,2)) AS refund_amount, CAST(coalesce(discrepancy_amount, 0) AS DECIMAL(18,2)) AS discrepancy_amount, net,
         CASE WHEN net < 0 THEN 'On Hold' WHEN coalesce(is_discrepancy, false) THEN 'Discrepancy' WHEN coalesce(is_pending, false) THEN 'Pending' ELSE 'Processed' END AS status,
         payment_method
  FROM netted),
old AS (
  SELECT DISTINCT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount, shipping_fee,
         refund_amount, discrepancy_amount, net_payout, status, payment_method
  FROM payout_ledger),
closes AS (
  SELECT '' AS m, * FROM old
  UNION ALL SELECT months.m, old.* FROM months CROSS JOIN old
            WHERE NOT EXISTS (SELECT 1 FROM posted p WHERE p.m = months.m AND p.transaction_id = old.transaction_id)
  UNION ALL SELECT * FROM posted),
changes AS (
  SELECT n.m, count(*) FILTER (WHERE b.transaction_id IS NULL) AS new_transactions,
         count(*) FILTER (WHERE b.transaction_id IS NOT NULL AND
           row(n.seller_id, n.transaction_date, n.month, n.gmv, n.commission_rate, n.commission_amount, n.shipping_fee, n.refund_amount, n.discrepancy_amount, n.net_payout, n.status, n.payment_method)
           IS DISTINCT FROM
           row(b.seller_id, b.transaction_date, b.month, b.gmv, b.commission_rate, b.commission_amount, b.shipping_fee, b.refund_amount, b.discrepancy_amount, b.net_payout, b.status, b.payment_method)) AS changed_transactions,
         count(*) AS transactions, sum(n.gmv) AS total_gmv, sum(n.net_payout) AS total_net_payout
  FROM closes n JOIN months ON n.m = months.m LEFT JOIN closes b ON b.m = months.previous AND b.transaction_id = n.transaction_id
  GROUP BY n.m),
s AS (
  SELECT c.m, c.seller_id, count(*) FILTER (WHERE status = 'Discrepancy' AND abs(discrepancy_amount) > 0) AS found,
         coalesce(sum(abs(discrepancy_amount)) FILTER (WHERE status = 'Discrepancy'), 0) AS at_risk,
         -- A refund rate counts as above 8 % once it rounds to 8.01 %, that is from 8.005 %.
         coalesce(sum(gmv) > 0 AND sum(refund_amount) * 100000 >= 8005 * sum(gmv), false) AS high_refund,
         3 * count(*) FILTER (WHERE status = 'Discrepancy') + 2 * count(*) FILTER (WHERE status = 'On Hold')
           + count(*) FILTER (WHERE status = 'Pending') + CASE WHEN high_refund THEN 5 ELSE 0 END AS score
  FROM closes c JOIN sellers ON c.seller_id = sellers.seller_id GROUP BY c.m, c.seller_id)
SELECT c.m AS close_month, new_transactions, changed_transactions, transactions, total_gmv, total_net_payout,
       CAST(coalesce(sum(found), 0) AS BIGINT) AS discrepancy_rows, CAST(coalesce(sum(at_risk), 0) AS DECIMAL(38,2)) AS amount_at_risk,
       count(*) FILTER (WHERE score > 15 AND score <= 999) AS critical_sellers, count(*) FILTER (WHERE high_refund) AS high_refund_sellers
FROM changes c LEFT JOIN s ON s.m = c.m
GROUP BY ALL ORDER BY close_month
