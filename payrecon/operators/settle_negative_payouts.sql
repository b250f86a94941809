-- Each seller's debts (negative payouts) and the later sales that pay them, oldest debt first (DuckDB).
WITH sales AS (
  SELECT DISTINCT transaction_id, seller_id, transaction_date, CAST(-net_payout * 100 AS HUGEINT) AS owed
  FROM payout_ledger WHERE net_payout <> 0),
summed AS (
  SELECT *, sum(owed) OVER w AS s, sum(greatest(owed, 0)) OVER w AS d FROM sales WHERE seller_id IS NOT NULL
  WINDOW w AS (PARTITION BY seller_id ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING)),
opened AS (
  SELECT *, s - least(0, min(s) OVER (PARTITION BY seller_id ORDER BY transaction_date, transaction_id ROWS UNBOUNDED PRECEDING)) AS still_open FROM summed),
paid AS (
  SELECT *, d - still_open AS paid_after, coalesce(lag(d - still_open) OVER (PARTITION BY seller_id ORDER BY transaction_date, transaction_id), 0) AS paid_before FROM opened),
parts AS (
  SELECT a.seller_id, a.transaction_id AS debt_id, a.transaction_date AS debt_date, b.transaction_id AS paid_by, b.transaction_date AS paid_on,
         least(a.d, b.paid_after) - greatest(a.d - a.owed, b.paid_before) AS cents
  FROM paid a JOIN paid b ON a.seller_id = b.seller_id AND a.owed > 0 AND b.paid_after > b.paid_before AND b.paid_before < a.d AND b.paid_after > a.d - a.owed),
debts AS (
  SELECT seller_id, transaction_id AS debt_id, transaction_date AS debt_date, owed FROM sales WHERE owed > 0),
rest AS (
  SELECT any_value(d.seller_id) AS seller_id, debt_id, any_value(d.debt_date) AS debt_date, any_value(owed) - coalesce(sum(cents), 0) AS cents
  FROM debts d LEFT JOIN parts p USING (debt_id) GROUP BY debt_id)
SELECT seller_id, debt_id, debt_date, paid_by, paid_on, CAST(CAST(cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS amount FROM parts
UNION ALL
SELECT seller_id, debt_id, debt_date, NULL, NULL, CAST(CAST(cents AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) FROM rest WHERE cents > 0
