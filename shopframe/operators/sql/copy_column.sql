SELECT line_no, initial_price, initial_price AS price FROM product_listings
