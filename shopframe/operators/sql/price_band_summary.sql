SELECT CASE WHEN initial_price IS NULL THEN NULL WHEN initial_price < 1 THEN 0
            ELSE CAST(10 ** (length(CAST(initial_price AS VARCHAR)) - 1) AS BIGINT) END AS band_low,
       COUNT(*) AS listing_count, COUNT(DISTINCT product_id) AS product_count,
       ROUND(AVG(CASE WHEN isnan(rating) THEN NULL ELSE rating END), 2) AS avg_rating,
       COUNT(*) FILTER (WHERE (CASE WHEN isnan(rating) THEN NULL ELSE rating END) >= 4.0 AND initial_price > 1000) AS premium_count
FROM product_listings GROUP BY 1
