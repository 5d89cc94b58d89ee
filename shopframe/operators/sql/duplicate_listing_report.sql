SELECT product_id, COUNT(*) AS listing_count, MIN(line_no) AS first_line_no, MAX(line_no) AS last_line_no,
       COUNT(DISTINCT initial_price) AS distinct_prices, MIN(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS min_rating, MAX(CASE WHEN isnan(rating) THEN NULL ELSE rating END) AS max_rating,
       MIN(initial_price) AS min_price, MAX(initial_price) AS max_price
FROM product_listings WHERE product_id IS NOT NULL
GROUP BY product_id HAVING COUNT(*) >= 2
