-- Per seller: payout errors, double postings and wrong commission, netted (DuckDB).
WITH t AS (
  SELECT l.*, s.seller_name,
         CAST(l.gmv * 100 AS HUGEINT) * CASE s.tier WHEN 'Platinum' THEN 800 WHEN 'Gold' THEN 1000 WHEN 'Silver' THEN 1200 ELSE 1500 END AS p_
  FROM (SELECT *, count(*) AS postings FROM payout_ledger GROUP BY ALL) l JOIN sellers s ON l.seller_id = s.seller_id),
d AS (
  SELECT *, CAST(CAST(p_ // 10000 + CASE WHEN p_ % 10000 > 5000 OR (p_ % 10000 = 5000 AND (p_ // 10000) % 2 = 1) THEN 1 ELSE 0 END AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2)) AS due
  FROM t),
g AS (
  SELECT seller_id, any_value(seller_name) AS seller_name,
         coalesce(sum(discrepancy_amount) FILTER (WHERE status = 'Discrepancy' AND discrepancy_amount > 0), 0) AS overpaid,
         coalesce(-sum(discrepancy_amount) FILTER (WHERE status = 'Discrepancy' AND discrepancy_amount < 0), 0) AS underpaid,
         sum(net_payout * (postings - 1)) AS paid_twice,
         sum(commission_amount - due) AS commission_overcharged
  FROM d GROUP BY seller_id)
SELECT *, underpaid + commission_overcharged - overpaid - paid_twice AS net_correction
FROM g WHERE overpaid <> 0 OR underpaid <> 0 OR paid_twice <> 0 OR commission_overcharged <> 0
ORDER BY abs(net_correction) DESC, seller_id
