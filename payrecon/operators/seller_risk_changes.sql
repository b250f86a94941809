-- Sellers whose risk tier differs from that of the calendar quarter before (DuckDB).
-- A refund rate counts as above 8 % once it rounds to 8.01 %, that is from 8.005 %.
WITH g AS (
  SELECT t.seller_id, year(t.transaction_date) * 4 + quarter(t.transaction_date) - 1 AS q,
         3 * count(*) FILTER (WHERE t.status = 'Discrepancy') + 2 * count(*) FILTER (WHERE t.status = 'On Hold')
           + count(*) FILTER (WHERE t.status = 'Pending')
           + CASE WHEN sum(t.gmv) > 0 AND sum(t.refund_amount) * 100000 >= 8005 * sum(t.gmv) THEN 5 ELSE 0 END AS score
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY ALL),
r AS (
  SELECT *, CASE WHEN score <= 3 THEN 'Low' WHEN score <= 8 THEN 'Medium' WHEN score <= 15 THEN 'High' WHEN score <= 999 THEN 'Critical' END AS band
  FROM g)
SELECT now.seller_id, CAST(now.q // 4 AS VARCHAR) || '-Q' || CAST(now.q % 4 + 1 AS VARCHAR) AS quarter, s.seller_name, s.category,
       CAST(before.score AS BIGINT) AS previous_score, before.band AS previous_tier,
       CAST(now.score AS BIGINT) AS risk_score, now.band AS risk_tier
FROM r AS now JOIN r AS before ON before.seller_id = now.seller_id AND before.q = now.q - 1
JOIN sellers s ON s.seller_id = now.seller_id
WHERE before.band IS DISTINCT FROM now.band
ORDER BY quarter, risk_score DESC, now.seller_id
