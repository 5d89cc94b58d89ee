WITH filled AS (
  SELECT line_no, product_id, title, coalesce(CASE WHEN isnan(rating) THEN NULL ELSE rating END, (SELECT median(rating) FROM product_listings WHERE rating IS NOT NULL AND NOT isnan(rating))) AS rating,
         coalesce(ratings_count, 0) AS ratings_count, initial_price, category
  FROM product_listings
  WHERE title IS NOT NULL AND initial_price IS NOT NULL
), premium AS (
  SELECT * FROM filled WHERE rating >= 4.0 AND initial_price > 1000
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no) = 1
)
SELECT product_id, title, rating, ratings_count, initial_price, category,
       initial_price AS price, 1 + CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10 AS quantity, initial_price * (1 + CAST(concat('0x', substr(md5(concat_ws(':', '42', CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) % 10) AS total_amount
FROM premium
