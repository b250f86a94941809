-- Count and total |amount| of detected discrepancies (DuckDB).
SELECT CAST(count(*) AS BIGINT) AS discrepancy_rows,
       CAST(coalesce(sum(abs(t.discrepancy_amount)), 0) AS DECIMAL(38,2)) AS amount_at_risk
FROM payout_ledger t
WHERE t.status = 'Discrepancy' AND abs(t.discrepancy_amount) > 0
  AND t.seller_id IN (SELECT seller_id FROM sellers)
