-- Sellers whose refund rate exceeds their category's by more than 5 points (DuckDB).
WITH s AS (
  SELECT t.seller_id, any_value(x.seller_name) AS seller_name, any_value(x.category) AS category,
         sum(t.gmv) AS gmv_sum, sum(t.refund_amount) AS refund_sum
  FROM payout_ledger t JOIN sellers x ON t.seller_id = x.seller_id
  GROUP BY t.seller_id),
c AS (SELECT category, sum(refund_sum) AS cat_refunds, sum(gmv_sum) AS cat_gmv FROM s GROUP BY category),
u AS (
  SELECT s.*, CAST(s.refund_sum * 100 AS HUGEINT) AS fn_, CAST(s.gmv_sum * 100 AS HUGEINT) AS fd_,
         CAST(c.cat_refunds * 100 AS HUGEINT) AS cn_, CAST(c.cat_gmv * 100 AS HUGEINT) AS cd_
  FROM s JOIN c ON s.category IS NOT DISTINCT FROM c.category),
r AS (
  SELECT seller_id, seller_name, category, CAST(gmv_sum AS DECIMAL(38,2)) AS total_gmv,
         CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct,
         CASE WHEN cd_ <> 0 THEN CAST(sign(cn_) * sign(cd_) * ((abs(cn_) * 20000 + abs(cd_)) // (2 * abs(cd_))) AS DOUBLE) / 100 END AS category_refund_rate_pct
  FROM u)
SELECT *, CAST(CAST(refund_rate_pct AS DECIMAL(20,2)) - CAST(category_refund_rate_pct AS DECIMAL(20,2)) AS DOUBLE) AS excess_points
FROM r WHERE CAST(refund_rate_pct AS DECIMAL(20,2)) - CAST(category_refund_rate_pct AS DECIMAL(20,2)) > 5
ORDER BY excess_points DESC, seller_id
