-- Transactions, share, GMV, payout, refunds and commission per posting month (DuckDB).
WITH g AS (
  SELECT month, count(*) AS txns, sum(gmv) AS total_gmv, sum(net_payout) AS total_net_payout,
         sum(refund_amount) AS total_refunds, count(*) FILTER (WHERE refund_amount > 0) AS refunded_txns,
         sum(commission_rate) AS rate_sum
  FROM payout_ledger GROUP BY month),
u AS (
  SELECT *, CAST(txns AS HUGEINT) * 10000 AS sn_, CAST(sum(txns) OVER () AS HUGEINT) * 10000 AS sd_,
         CAST(total_refunds * 100 AS HUGEINT) AS fn_, CAST(total_gmv * 100 AS HUGEINT) AS fd_,
         CAST(rate_sum * 10000 AS HUGEINT) AS rn_, CAST(txns AS HUGEINT) * 10000 AS rd_
  FROM g)
SELECT month, CAST(txns AS BIGINT) AS txns,
       CASE WHEN sd_ <> 0 THEN CAST(sign(sn_) * sign(sd_) * ((abs(sn_) * 20000 + abs(sd_)) // (2 * abs(sd_))) AS DOUBLE) / 100 END AS share_pct,
       CAST(total_gmv AS DECIMAL(38,2)) AS total_gmv,
       CAST(total_net_payout AS DECIMAL(38,2)) AS total_net_payout,
       CAST(total_refunds AS DECIMAL(38,2)) AS total_refunds,
       CASE WHEN fd_ <> 0 THEN CAST(sign(fn_) * sign(fd_) * ((abs(fn_) * 20000 + abs(fd_)) // (2 * abs(fd_))) AS DOUBLE) / 100 END AS refund_rate_pct,
       CAST(refunded_txns AS BIGINT) AS refunded_txns,
       CASE WHEN rd_ <> 0 THEN CAST(sign(rn_) * sign(rd_) * ((abs(rn_) * 20000 + abs(rd_)) // (2 * abs(rd_))) AS DOUBLE) / 100 END AS avg_commission_pct
FROM u ORDER BY month
