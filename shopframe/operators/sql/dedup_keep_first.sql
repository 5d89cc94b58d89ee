SELECT line_no, product_id, title, rating, ratings_count, initial_price, final_price, category, seller FROM product_listings
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
