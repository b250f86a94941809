-- Feed deliveries per sale month that arrived after the month closed (DuckDB).
WITH d AS (
  SELECT DISTINCT transaction_id, received_at, transaction_date, gmv
  FROM sales_feed WHERE transaction_date IS NOT NULL),
m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS sale_month, gmv,
         CAST(timezone('UTC', received_at) AS DATE) AS arrived, transaction_date
  FROM d),
f AS (SELECT *, strftime(arrived, '%Y-%m') > sale_month AS late FROM m),
g AS (
  SELECT sale_month, count(*) AS deliveries, count(*) FILTER (WHERE late) AS late_deliveries,
         coalesce(sum(gmv) FILTER (WHERE late), 0) AS late_gmv,
         max(arrived - transaction_date) FILTER (WHERE late) AS max_days_late
  FROM f GROUP BY sale_month)
SELECT sale_month, CAST(deliveries AS BIGINT) AS deliveries, CAST(late_deliveries AS BIGINT) AS late_deliveries,
       CASE WHEN deliveries <> 0 THEN CAST((CAST(late_deliveries AS HUGEINT) * 20000 + deliveries) // (2 * deliveries) AS DOUBLE) / 100 END AS late_pct,
       CAST(late_gmv AS DECIMAL(38,2)) AS late_gmv,
       CAST(max_days_late AS INTEGER) AS max_days_late
FROM g ORDER BY sale_month
