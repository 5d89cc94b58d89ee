SELECT regexp_replace(title, '^\s+|\s+$', '', 'g') AS brand, COUNT(*) AS listing_count,
       COUNT(DISTINCT product_id) AS product_count, COUNT(DISTINCT category) AS category_count,
       ROUND(AVG(CASE WHEN isnan(rating) THEN NULL ELSE rating END), 2) AS avg_rating
FROM product_listings WHERE title IS NOT NULL GROUP BY 1
