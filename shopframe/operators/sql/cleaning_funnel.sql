WITH f AS (
  SELECT product_id, title IS NOT NULL AND initial_price IS NOT NULL AS kept,
         title IS NOT NULL AND initial_price IS NOT NULL AND coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, (SELECT median(rating) FROM product_listings WHERE rating IS NOT NULL AND NOT isnan(rating))) >= 4.0 AND initial_price > 1000 AS passed
  FROM product_listings
)
SELECT 'loaded' AS stage, COUNT(*) AS n_rows, 9 AS n_cols FROM f
UNION ALL SELECT 'nulls_handled', COUNT(*) FILTER (WHERE kept), 9 FROM f
UNION ALL SELECT 'filtered', COUNT(*) FILTER (WHERE passed), 6 FROM f
UNION ALL SELECT 'deduplicated', COUNT(DISTINCT coalesce(CAST(product_id AS VARCHAR), '<null>')) FILTER (WHERE passed), 6 FROM f
