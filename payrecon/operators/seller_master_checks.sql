-- Seller records with a bad tier, missing category or region, or a bad name (DuckDB).
WITH c AS (
  SELECT seller_id, tier,
         coalesce(tier NOT IN ('Platinum', 'Gold', 'Silver', 'Bronze'), true) AS bad_tier,
         category IS NULL AS missing_category,
         region IS NULL AS missing_region,
         coalesce(seller_name IS NULL OR length(trim(seller_name)) = 0
                  OR regexp_matches(seller_name, '^\s|\s$'), true) AS bad_name,
         CAST(CASE tier WHEN 'Platinum' THEN 0.08 WHEN 'Gold' THEN 0.10 WHEN 'Silver' THEN 0.12 ELSE 0.15 END AS DECIMAL(5,4)) AS effective_commission_rate
  FROM sellers)
SELECT * FROM c WHERE bad_tier OR missing_category OR missing_region OR bad_name
ORDER BY seller_id
