SELECT line_no, product_id, title, rating, coalesce(ratings_count, 0) AS ratings_count,
       initial_price, final_price, category, seller
FROM product_listings
