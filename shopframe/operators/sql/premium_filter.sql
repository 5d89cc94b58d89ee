SELECT line_no, product_id, title, rating, ratings_count, initial_price, final_price, category, seller FROM product_listings WHERE (CASE WHEN isnan(rating) THEN NULL ELSE rating END) >= 4.0 AND initial_price > 1000
