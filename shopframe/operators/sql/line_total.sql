SELECT line_no, initial_price AS price, 1 + CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10 AS quantity, initial_price * (1 + CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10) AS total_amount
FROM product_listings
