-- Registered sellers with no posting under their exact id (DuckDB).
SELECT seller_id, seller_name, tier, category, onboarding_date
FROM sellers s
WHERE NOT EXISTS (SELECT 1 FROM payout_ledger t WHERE t.seller_id = s.seller_id)
ORDER BY seller_id
