SELECT line_no, product_id, title, coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, (SELECT median(rating) FROM product_listings WHERE rating IS NOT NULL AND NOT isnan(rating))) AS rating,
       ratings_count, initial_price, final_price, category, seller
FROM product_listings
