-- Postings whose seller cannot be matched (DuckDB).
SELECT transaction_id, seller_id, month, gmv, net_payout, status,
       CASE WHEN seller_id IS NULL THEN 'missing_seller_id' ELSE 'unknown_seller' END AS reason
FROM payout_ledger t
WHERE seller_id IS NULL OR NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = t.seller_id)
