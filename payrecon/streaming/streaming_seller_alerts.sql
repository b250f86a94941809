-- Days on which sellers' alerts opened or closed: the ledger of every day, built anew (DuckDB).
WITH valid AS (
  SELECT * FROM sales_feed
  WHERE transaction_date IS NOT NULL AND seller_id IS NOT NULL AND gmv IS NOT NULL AND gmv >= 0),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY transaction_id, received_at ORDER BY transaction_id) = 1),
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
  FROM netted),
versions AS (
  SELECT * EXCLUDE (is_discrepancy, received_at), received_at AS known_from FROM posted
  UNION ALL
  SELECT DISTINCT transaction_id, seller_id, transaction_date, month, gmv, commission_rate, commission_amount, shipping_fee,
         refund_amount, discrepancy_amount, net_payout, status, payment_method, NULL
  FROM payout_ledger),
history AS (
  SELECT *, lead(known_from) OVER (PARTITION BY transaction_id ORDER BY known_from NULLS FIRST) AS known_to FROM versions),
spans AS (
  SELECT seller_id, gmv, refund_amount, status,
         coalesce(CAST(timezone('UTC', known_from) AS DATE), DATE '0001-01-01') AS first_day,
         coalesce(CAST(timezone('UTC', known_to) AS DATE), DATE '9999-01-01') AS end_day
  FROM history),
days AS (
  SELECT DATE '0001-01-01' AS day UNION SELECT CAST(timezone('UTC', received_at) AS DATE) FROM sales_feed),
g AS (
  SELECT d.day, v.seller_id,
         count(*) FILTER (WHERE v.status = 'Discrepancy') AS d, count(*) FILTER (WHERE v.status = 'On Hold') AS h,
         count(*) FILTER (WHERE v.status = 'Pending') AS p,
         CAST(sum(v.refund_amount) * 100 AS HUGEINT) AS fn_, CAST(sum(v.gmv) * 100 AS HUGEINT) AS fd_
  FROM days d JOIN spans v ON v.first_day <= d.day AND v.end_day > d.day JOIN sellers s ON s.seller_id = v.seller_id
  GROUP BY d.day, v.seller_id),
r AS (SELECT *, CASE WHEN fd_ <> 0 THEN CAST((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_)) AS DOUBLE) / 100 END AS rate FROM g),
scored AS (SELECT *, 3 * d + 2 * h + p + CASE WHEN rate > 8 THEN 5 ELSE 0 END AS score FROM r),
every AS (
  SELECT days.day, s.seller_id, x.score, x.rate FROM days CROSS JOIN sellers s
  LEFT JOIN scored x ON x.day = days.day AND x.seller_id = s.seller_id),
states AS (
  SELECT 'Seller Risk' AS alert_type, seller_id, day, coalesce(score BETWEEN 16 AND 999, false) AS active, CAST(score AS DOUBLE) AS metric FROM every
  UNION ALL
  SELECT 'High Refund Rate', seller_id, day, coalesce(rate > 8, false), rate FROM every),
changes AS (
  SELECT *, lag(active, 1, false) OVER (PARTITION BY alert_type, seller_id ORDER BY day) AS before FROM states)
SELECT alert_type, seller_id, nullif(day, DATE '0001-01-01') AS event_date,
       CASE WHEN active THEN 'opened' ELSE 'closed' END AS event, metric
FROM changes WHERE active <> before
