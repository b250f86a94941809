-- Feed rows that cannot be posted, with the first failing check (DuckDB).
SELECT *,
       CASE WHEN transaction_date IS NULL THEN 'missing_transaction_date'
            WHEN seller_id IS NULL THEN 'missing_seller_id'
            WHEN gmv IS NULL THEN 'missing_gmv'
            WHEN gmv < 0 THEN 'negative_gmv' END AS reason
FROM sales_feed
WHERE transaction_date IS NULL OR seller_id IS NULL OR gmv IS NULL OR gmv < 0
