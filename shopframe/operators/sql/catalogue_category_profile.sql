SELECT lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
       COUNT(*) AS listing_count, COUNT(DISTINCT product_id) AS product_count,
       COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS missing_rating_count,
       median(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS median_rating,
       MIN(initial_price) AS min_price, MAX(initial_price) AS max_price
FROM product_listings GROUP BY 1
