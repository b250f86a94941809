-- Ingestion figures per delivery batch (DuckDB).
WITH d AS (
  SELECT transaction_id, received_at, any_value(batch_id) AS batch_id, count(*) AS feed_rows,
         any_value(gmv) AS gmv,
         bool_and(transaction_date IS NOT NULL AND seller_id IS NOT NULL AND gmv IS NOT NULL AND gmv >= 0) AS valid
  FROM sales_feed GROUP BY transaction_id, received_at),
m AS (
  SELECT d.*, received_at > min(received_at) OVER (PARTITION BY transaction_id) AS correction,
         transaction_id IN (SELECT transaction_id FROM payout_ledger) AS restated
  FROM d)
SELECT batch_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       CAST(sum(feed_rows) AS BIGINT) AS feed_rows, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(feed_rows) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE NOT valid) AS BIGINT) AS invalid_deliveries,
       CAST(count(*) FILTER (WHERE correction) AS BIGINT) AS corrections,
       CAST(count(*) FILTER (WHERE restated) AS BIGINT) AS restatements,
       CAST(coalesce(sum(gmv) FILTER (WHERE valid), 0) AS DECIMAL(38,2)) AS valid_gmv
FROM m GROUP BY batch_id ORDER BY batch_id
