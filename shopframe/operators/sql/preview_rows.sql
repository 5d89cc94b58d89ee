SELECT line_no, product_id, title, rating, ratings_count, initial_price, final_price, category, seller FROM product_listings ORDER BY line_no LIMIT 5
