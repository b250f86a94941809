-- Each month's payout against the previous month present (DuckDB).
WITH m AS (SELECT month, sum(net_payout) AS total_payout FROM payout_ledger GROUP BY month),
l AS (SELECT month, total_payout, lag(total_payout) OVER (ORDER BY month) AS prev_payout FROM m),
p AS (SELECT *, CAST((total_payout - prev_payout) * 100 AS HUGEINT) AS n_, CAST(prev_payout * 100 AS HUGEINT) AS d_ FROM l)
SELECT month, CAST(total_payout AS DECIMAL(38,2)) AS total_payout,
       CAST(prev_payout AS DECIMAL(38,2)) AS prev_payout,
       CASE WHEN d_ <> 0 THEN CAST(sign(n_) * sign(d_) * ((abs(n_) * 20000 + abs(d_)) // (2 * abs(d_))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM p ORDER BY month
