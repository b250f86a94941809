-- Monthly payout statement per seller (DuckDB).
SELECT t.seller_id, any_value(s.seller_name) AS seller_name, any_value(s.tier) AS tier, t.month,
       CAST(count(*) AS BIGINT) AS txns,
       CAST(sum(t.gmv) AS DECIMAL(38,2)) AS total_gmv,
       CAST(sum(t.commission_amount) AS DECIMAL(38,2)) AS total_commission,
       CAST(sum(t.shipping_fee) AS DECIMAL(38,2)) AS total_shipping,
       CAST(sum(t.refund_amount) AS DECIMAL(38,2)) AS total_refunds,
       CAST(sum(t.net_payout) AS DECIMAL(38,2)) AS total_net_payout,
       CAST(count(*) FILTER (WHERE t.status = 'Processed') AS BIGINT) AS processed_txns,
       CAST(count(*) FILTER (WHERE t.status = 'Pending') AS BIGINT) AS pending_txns,
       CAST(count(*) FILTER (WHERE t.status = 'Discrepancy') AS BIGINT) AS discrepancy_txns,
       CAST(count(*) FILTER (WHERE t.status = 'On Hold') AS BIGINT) AS on_hold_txns
FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
GROUP BY t.seller_id, t.month
ORDER BY t.seller_id, t.month
