-- Ledger rows that break a posting rule (DuckDB).
WITH j AS (
  SELECT t.*,
         CAST(CASE s.tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12 ELSE 0.15 END AS DECIMAL(5,4)) AS expected_rate,
         CAST(t.gmv * 100 AS HUGEINT) * CAST(t.commission_rate * 10000 AS HUGEINT) AS p_,
         CAST(t.gmv - t.commission_amount - coalesce(t.shipping_fee, 0) - coalesce(t.refund_amount, 0)
              + coalesce(t.discrepancy_amount, 0) AS DECIMAL(18,2)) AS expected_net_payout
  FROM payout_ledger t LEFT JOIN sellers s ON t.seller_id = s.seller_id),
c AS (
  SELECT *,
         commission_rate <> expected_rate AS rate_mismatch,
         CAST(commission_amount * 100 AS HUGEINT) <>
           p_ // 10000 + CASE WHEN p_ % 10000 > 5000 OR (p_ % 10000 = 5000 AND (p_ // 10000) % 2 = 1) THEN 1 ELSE 0 END AS commission_mismatch,
         net_payout <> expected_net_payout AS net_mismatch,
         (status NOT IN ('Processed', 'Pending', 'Discrepancy', 'On Hold')) OR ((status = 'On Hold') <> (net_payout < 0)) AS status_mismatch
  FROM j)
SELECT transaction_id, seller_id, commission_rate, expected_rate, rate_mismatch, commission_mismatch,
       net_payout, expected_net_payout, net_mismatch, status, status_mismatch
FROM c WHERE rate_mismatch OR commission_mismatch OR net_mismatch OR status_mismatch
