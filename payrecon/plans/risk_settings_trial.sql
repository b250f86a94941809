-- Sellers per risk tier and alerts under the usual settings and with an open top tier (DuckDB).
-- A refund rate counts as above 8 % once it rounds to 8.01 %, that is from 8.005 %.
WITH g AS (
  SELECT t.seller_id, coalesce(sum(t.gmv) > 0 AND sum(t.refund_amount) * 100000 >= 8005 * sum(t.gmv), false) AS high_refund,
         3 * count(*) FILTER (WHERE t.status = 'Discrepancy') + 2 * count(*) FILTER (WHERE t.status = 'On Hold')
           + count(*) FILTER (WHERE t.status = 'Pending') + CASE WHEN high_refund THEN 5 ELSE 0 END AS score
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
d AS (
  SELECT count(*) AS large_discrepancies
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  WHERE t.status = 'Discrepancy' AND abs(t.discrepancy_amount) > 400),
settings(setting, top) AS (VALUES ('reference', 999), ('open_top', 9000000000000000000))
SELECT setting,
       count(*) FILTER (WHERE score <= 3) AS low_sellers,
       count(*) FILTER (WHERE score BETWEEN 4 AND 8) AS medium_sellers,
       count(*) FILTER (WHERE score BETWEEN 9 AND 15) AS high_sellers,
       count(*) FILTER (WHERE score > 15 AND score <= top) AS critical_sellers,
       count(*) FILTER (WHERE score > top) AS untiered_sellers,
       count(*) FILTER (WHERE high_refund) AS high_refund_sellers,
       any_value(large_discrepancies) AS large_discrepancies
FROM settings LEFT JOIN g ON true CROSS JOIN d
GROUP BY setting
