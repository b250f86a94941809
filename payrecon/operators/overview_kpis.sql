-- Dashboard headline figures (DuckDB).
SELECT CAST(count(*) AS BIGINT) AS transactions,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS active_sellers,
       CAST(coalesce(sum(gmv), 0) AS DECIMAL(38,2)) AS total_gmv,
       CAST(coalesce(sum(net_payout), 0) AS DECIMAL(38,2)) AS total_net_payout,
       CAST(count(*) FILTER (WHERE status = 'Discrepancy' AND abs(discrepancy_amount) > 0
                               AND seller_id IN (SELECT seller_id FROM sellers)) AS BIGINT) AS discrepancy_count,
       CAST(coalesce(sum(abs(discrepancy_amount)) FILTER (WHERE status = 'Discrepancy' AND abs(discrepancy_amount) > 0
                               AND seller_id IN (SELECT seller_id FROM sellers)), 0) AS DECIMAL(38,2)) AS amount_at_risk
FROM payout_ledger
