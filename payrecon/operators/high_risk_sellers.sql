-- Sellers whose status-weighted score exceeds 10 (DuckDB).
SELECT t.seller_id, any_value(s.seller_name) AS seller_name, any_value(s.tier) AS tier,
       CAST(3 * count(*) FILTER (WHERE t.status = 'Discrepancy')
            + 2 * count(*) FILTER (WHERE t.status = 'On Hold')
            + count(*) FILTER (WHERE t.status = 'Pending') AS BIGINT) AS risk_score,
       CAST(count(*) AS BIGINT) AS total_txns
FROM payout_ledger t JOIN sellers s ON t.seller_id = s.seller_id
GROUP BY t.seller_id
HAVING risk_score > 10
ORDER BY risk_score DESC, t.seller_id
