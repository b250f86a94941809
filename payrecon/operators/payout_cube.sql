-- Payout totals for every mix of month, tier, category and region (DuckDB).
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(tier) = 0 THEN 'tier' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(region) = 0 THEN 'region' END) AS grouped_by,
       month, tier, category, region, count(DISTINCT l.seller_id) AS active_sellers, count(*) AS transactions,
       CAST(sum(gmv) AS DECIMAL(38,2)) AS total_gmv, CAST(sum(refund_amount) AS DECIMAL(38,2)) AS total_refunds, CAST(sum(net_payout) AS DECIMAL(38,2)) AS total_net_payout,
       CASE WHEN sum(gmv) <> 0 THEN CAST((CAST(sum(refund_amount) * 100 AS HUGEINT) * 20000 + CAST(sum(gmv) * 100 AS HUGEINT)) // (2 * CAST(sum(gmv) * 100 AS HUGEINT)) AS DOUBLE) / 100 END AS refund_rate_pct,
       count(*) FILTER (WHERE status = 'Discrepancy') AS discrepancy_count
FROM payout_ledger l LEFT JOIN sellers s ON l.seller_id = s.seller_id
GROUP BY CUBE (month, tier, category, region)
