-- Registered sellers and posting activity per seller tier (DuckDB).
WITH reg AS (SELECT tier, count(*) AS registered_sellers FROM sellers GROUP BY tier),
act AS (
  SELECT s.tier, count(DISTINCT t.seller_id) AS active_sellers, count(*) AS txns,
         sum(t.gmv) AS gmv, sum(t.net_payout) AS net, sum(t.refund_amount) AS refunds,
         sum(t.commission_rate) AS rates
  FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
  GROUP BY s.tier),
j AS (
  SELECT reg.tier, reg.registered_sellers, act.active_sellers, act.txns, act.gmv, act.net,
         CAST(act.refunds * 100 AS HUGEINT) AS fn_, CAST(act.gmv * 100 AS HUGEINT) AS fd_,
         CAST(act.rates * 10000 AS HUGEINT) AS rn_, CAST(act.txns AS HUGEINT) * 10000 AS rd_
  FROM reg LEFT JOIN act ON reg.tier IS NOT DISTINCT FROM act.tier)
SELECT tier, CAST(registered_sellers AS BIGINT) AS registered_sellers,
       CAST(coalesce(active_sellers, 0) AS BIGINT) AS active_sellers,
       CAST(coalesce(txns, 0) AS BIGINT) AS txns,
       CAST(coalesce(gmv, 0) AS DECIMAL(38,2)) AS total_gmv,
       CAST(coalesce(net, 0) AS DECIMAL(38,2)) AS total_net_payout,
       CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct,
       CASE WHEN rd_ <> 0 THEN CAST(sign(rn_) * sign(rd_) * ((abs(rn_) * 20000 + abs(rd_)) // (2 * abs(rd_))) AS DOUBLE) / 100 END AS avg_commission_pct
FROM j ORDER BY registered_sellers DESC, tier NULLS LAST
