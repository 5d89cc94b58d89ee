SELECT CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating, COUNT(*) AS listing_count,
       ROUND(COUNT(*) / (SELECT COUNT(*) FROM product_listings), 4) AS share
FROM product_listings GROUP BY 1
