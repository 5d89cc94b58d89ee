WITH c AS (SELECT COUNT(*) AS n FROM product_listings),
m AS (
  SELECT column_name, null_count FROM (
    SELECT COUNT(*) FILTER (WHERE line_no IS NULL) AS line_no,
           COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
           COUNT(*) FILTER (WHERE title IS NULL) AS title,
           COUNT(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS rating,
           COUNT(*) FILTER (WHERE ratings_count IS NULL) AS ratings_count,
           COUNT(*) FILTER (WHERE initial_price IS NULL) AS initial_price,
           COUNT(*) FILTER (WHERE final_price IS NULL) AS final_price,
           COUNT(*) FILTER (WHERE category IS NULL) AS category,
           COUNT(*) FILTER (WHERE seller IS NULL) AS seller
    FROM product_listings
  ) UNPIVOT (null_count FOR column_name IN (line_no, product_id, title, rating, ratings_count,
                                             initial_price, final_price, category, seller))
)
SELECT CAST(position AS INTEGER) AS position, m.column_name, data_type, c.n - m.null_count AS non_null_count,
       m.null_count AS missing_count, c.n AS row_count
FROM m, c, (VALUES (1, 'line_no', 'bigint'), (2, 'product_id', 'bigint'), (3, 'title', 'string'),
                   (4, 'rating', 'double'), (5, 'ratings_count', 'bigint'), (6, 'initial_price', 'bigint'),
                   (7, 'final_price', 'bigint'), (8, 'category', 'string'), (9, 'seller', 'string'))
     AS t(position, column_name, data_type)
WHERE t.column_name = m.column_name
