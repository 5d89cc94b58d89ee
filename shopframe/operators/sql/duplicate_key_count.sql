SELECT COUNT(*) - COUNT(DISTINCT coalesce(CAST(product_id AS VARCHAR), '<null>')) AS duplicate_count
FROM product_listings
