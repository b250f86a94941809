-- Transactions and sellers behind each reconciliation alert (DuckDB).
WITH g AS (
  SELECT t.seller_id,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS d,
         count(*) FILTER (WHERE t.status = 'On Hold') AS h,
         count(*) FILTER (WHERE t.status = 'Pending') AS p,
         sum(t.refund_amount) AS refund_sum, sum(t.gmv) AS gmv_sum
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
u AS (SELECT *, CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(gmv_sum * 100 AS HUGEINT) AS fd_ FROM g),
r AS (
  SELECT *, CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS rate
  FROM u),
s AS (SELECT *, 3 * d + 2 * h + p + CASE WHEN rate > 8 THEN 5 ELSE 0 END AS score FROM r)
SELECT 'Large Discrepancy' AS alert_type, t.transaction_id AS subject_id, t.seller_id,
       CAST(abs(t.discrepancy_amount) AS DOUBLE) AS metric
FROM payout_ledger t JOIN sellers x ON t.seller_id = x.seller_id
WHERE t.status = 'Discrepancy' AND abs(t.discrepancy_amount) > 400
UNION ALL
SELECT 'Seller Risk', seller_id, seller_id, CAST(score AS DOUBLE) FROM s WHERE score BETWEEN 16 AND 999
UNION ALL
SELECT 'High Refund Rate', seller_id, seller_id, rate FROM s WHERE rate > 8
