SELECT line_no, product_id, title, rating, ratings_count, initial_price, final_price, category, seller FROM product_listings WHERE title IS NOT NULL AND initial_price IS NOT NULL
