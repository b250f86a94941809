-- Each month's payout against every earlier month (DuckDB).
WITH m AS (SELECT month, sum(net_payout) AS total_payout FROM payout_ledger GROUP BY month),
p AS (
  SELECT a.month, a.total_payout, b.total_payout AS prev_payout, b.month AS prev_month,
         CAST((a.total_payout - b.total_payout) * 100 AS HUGEINT) AS n_,
         CAST(b.total_payout * 100 AS HUGEINT) AS d_
  FROM m a LEFT JOIN m b ON a.month > b.month)
SELECT month, CAST(total_payout AS DECIMAL(38,2)) AS total_payout,
       CAST(prev_payout AS DECIMAL(38,2)) AS prev_payout,
       CASE WHEN d_ <> 0 THEN CAST(sign(n_) * sign(d_) * ((abs(n_) * 20000 + abs(d_)) // (2 * abs(d_))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM p ORDER BY month, prev_month
