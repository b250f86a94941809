-- Rows and GMV of each exported view (DuckDB).
WITH a AS (SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS gmv FROM payout_ledger),
j AS (SELECT t.*, s.category FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id),
r AS (SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS gmv FROM j),
d AS (SELECT * FROM j WHERE status = 'Discrepancy' AND abs(discrepancy_amount) > 0)
SELECT 'overview_kpis' AS view, 1 AS row_count, gmv FROM a
UNION ALL SELECT 'monthly_payout_summary', (SELECT count(DISTINCT month) FROM payout_ledger), gmv FROM a
UNION ALL SELECT 'monthly_refund_rate', (SELECT count(DISTINCT month) FROM payout_ledger), gmv FROM a
UNION ALL SELECT 'status_breakdown', (SELECT count(*) FROM (SELECT DISTINCT status FROM payout_ledger)), gmv FROM a
UNION ALL SELECT 'payment_method_breakdown', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM payout_ledger)), gmv FROM a
UNION ALL SELECT 'category_performance', (SELECT count(*) FROM (SELECT DISTINCT category FROM j)), gmv FROM r
UNION ALL SELECT 'seller_reconciliation', (SELECT count(DISTINCT seller_id) FROM j), gmv FROM r
UNION ALL SELECT 'tier_summary', (SELECT count(*) FROM (SELECT DISTINCT tier FROM sellers)), gmv FROM r
UNION ALL SELECT 'detect_discrepancies', (SELECT count(*) FROM d), (SELECT CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) FROM d)
