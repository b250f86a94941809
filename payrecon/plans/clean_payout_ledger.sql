-- One repaired row per sale whose seller and status are known (DuckDB).
WITH s AS (
  SELECT seller_id, lower(regexp_replace(seller_id, '^[\s\p{Z}\x{85}\x0b]+|[\s\p{Z}\x{85}\x0b]+$', '', 'g')) AS loose FROM sellers),
near AS (SELECT loose, min(seller_id) AS seller_id FROM s GROUP BY loose HAVING count(*) = 1),
t AS (
  SELECT DISTINCT *,
         lower(regexp_replace(seller_id, '^[\s\p{Z}\x{85}\x0b]+|[\s\p{Z}\x{85}\x0b]+$', '', 'g')) AS loose_seller,
         lower(regexp_replace(status, '^[\s\p{Z}\x{85}\x0b]+|[\s\p{Z}\x{85}\x0b]+$', '', 'g')) AS loose_status,
         upper(regexp_replace(payment_method, '^[\s\p{Z}\x{85}\x0b]+|[\s\p{Z}\x{85}\x0b]+$', '', 'g')) AS loose_method
  FROM payout_ledger)
SELECT t.transaction_id, coalesce(s.seller_id, near.seller_id) AS seller_id, t.transaction_date, t.month, t.gmv, t.commission_rate,
       t.commission_amount, t.shipping_fee, CAST(coalesce(t.refund_amount, 0) AS DECIMAL(18,2)) AS refund_amount,
       CAST(coalesce(t.discrepancy_amount, 0) AS DECIMAL(18,2)) AS discrepancy_amount, t.net_payout,
       CASE loose_status WHEN 'processed' THEN 'Processed' WHEN 'pending' THEN 'Pending' WHEN 'discrepancy' THEN 'Discrepancy' ELSE 'On Hold' END AS status,
       CASE WHEN loose_method IN ('NEFT', 'IMPS', 'UPI', 'RTGS') THEN loose_method ELSE t.payment_method END AS payment_method
FROM t LEFT JOIN s ON t.seller_id = s.seller_id LEFT JOIN near ON t.loose_seller = near.loose
WHERE coalesce(s.seller_id, near.seller_id) IS NOT NULL AND loose_status IN ('processed', 'pending', 'discrepancy', 'on hold')
