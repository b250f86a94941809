-- The sales that cover one of 1,000 evenly spaced rupees of all payouts laid end to end (DuckDB).
WITH sales AS (
  SELECT DISTINCT transaction_id, seller_id, month, status, gmv, discrepancy_amount, net_payout, CAST(abs(net_payout) * 100 AS HUGEINT) AS size FROM payout_ledger),
laid AS (
  SELECT *, sum(size) OVER (ORDER BY month, status, transaction_id ROWS UNBOUNDED PRECEDING) AS upto, sum(size) OVER () AS total FROM sales),
points AS (
  SELECT (2 * k - 1) * (SELECT any_value(total) FROM laid) AS p FROM range(1, 1001) r(k)),  -- in units of a 2,000th of a cent
hit AS (
  SELECT transaction_id, count(*) AS hits FROM laid JOIN points ON p > 2000 * (upto - size) AND p <= 2000 * upto GROUP BY transaction_id)
SELECT transaction_id, seller_id, month, status, gmv, discrepancy_amount, net_payout, hits, CAST(hits AS DOUBLE) * CAST(total AS DOUBLE) / (1000.0 * CAST(size AS DOUBLE)) AS weight
FROM laid JOIN hit USING (transaction_id) WHERE total > 0
