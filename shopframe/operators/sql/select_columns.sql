SELECT line_no, product_id, title, rating, ratings_count, initial_price, category FROM product_listings
