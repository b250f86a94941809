-- Sellers per risk tier, four rows (DuckDB).
WITH g AS (
  SELECT t.seller_id,
         count(*) FILTER (WHERE t.status = 'Discrepancy') AS d,
         count(*) FILTER (WHERE t.status = 'On Hold') AS h,
         count(*) FILTER (WHERE t.status = 'Pending') AS p,
         sum(t.refund_amount) AS refund_sum, sum(t.gmv) AS gmv_sum
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY t.seller_id),
u AS (SELECT *, CAST(refund_sum * 100 AS HUGEINT) AS fn_, CAST(gmv_sum * 100 AS HUGEINT) AS fd_ FROM g),
r AS (
  SELECT 3 * d + 2 * h + p
         + CASE WHEN (CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END) > 8
                THEN 5 ELSE 0 END AS score
  FROM u),
t AS (
  SELECT CASE WHEN score BETWEEN 0 AND 3 THEN 'Low' WHEN score BETWEEN 4 AND 8 THEN 'Medium'
              WHEN score BETWEEN 9 AND 15 THEN 'High' WHEN score BETWEEN 16 AND 999 THEN 'Critical' END AS tier
  FROM r),
tiers AS (SELECT * FROM (VALUES ('Low', 0), ('Medium', 1), ('High', 2), ('Critical', 3)) v(risk_tier, ord))
SELECT tiers.risk_tier, CAST(count(t.tier) AS BIGINT) AS sellers
FROM tiers LEFT JOIN t ON t.tier = tiers.risk_tier
GROUP BY tiers.risk_tier, tiers.ord
ORDER BY sellers DESC, tiers.ord
