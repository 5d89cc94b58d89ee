SELECT line_no, product_id, 1 + CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10 AS quantity FROM product_listings
