-- Pending and On Hold postings by age band as of the latest sale date (DuckDB).
WITH a AS (SELECT max(transaction_date) AS as_of FROM payout_ledger),
w AS (
  SELECT t.status, t.seller_id, t.net_payout, a.as_of, a.as_of - t.transaction_date AS age_days
  FROM payout_ledger t, a WHERE t.status IN ('Pending', 'On Hold')),
b AS (
  SELECT *, CASE WHEN age_days BETWEEN 0 AND 30 THEN '0-30' WHEN age_days BETWEEN 31 AND 60 THEN '31-60'
                 WHEN age_days BETWEEN 61 AND 90 THEN '61-90' WHEN age_days >= 91 THEN '91+' ELSE 'future' END AS age_band
  FROM w)
SELECT any_value(as_of) AS as_of, status, age_band, CAST(count(*) AS BIGINT) AS txns,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS sellers, CAST(sum(net_payout) AS DECIMAL(38,2)) AS total_net_payout
FROM b GROUP BY status, age_band
ORDER BY status, CASE age_band WHEN '0-30' THEN 0 WHEN '31-60' THEN 1 WHEN '61-90' THEN 2 WHEN '91+' THEN 3 ELSE 4 END
