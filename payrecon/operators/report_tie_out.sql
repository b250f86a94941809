-- Ledger totals split into rows the seller join keeps and leaves out (DuckDB).
WITH m AS (
  SELECT t.*, (t.seller_id IN (SELECT seller_id FROM sellers)) IS TRUE AS matched FROM payout_ledger t)
SELECT CAST(count(*) AS BIGINT) AS ledger_rows,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS ledger_gmv,
       CAST(coalesce(sum(net_payout), 0) AS DECIMAL(38,2)) AS ledger_net_payout,
       CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched_rows,
       CAST(coalesce(sum(gmv) FILTER (WHERE matched), 0) AS DECIMAL(38,2)) AS matched_gmv,
       CAST(coalesce(sum(net_payout) FILTER (WHERE matched), 0) AS DECIMAL(38,2)) AS matched_net_payout,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS orphan_rows,
       CAST(coalesce(sum(gmv) FILTER (WHERE NOT matched), 0) AS DECIMAL(38,2)) AS orphan_gmv,
       CAST(coalesce(sum(net_payout) FILTER (WHERE NOT matched), 0) AS DECIMAL(38,2)) AS orphan_net_payout
FROM m
