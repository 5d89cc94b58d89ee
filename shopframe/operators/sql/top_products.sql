SELECT product_id, product_name, category,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM order_lines GROUP BY product_id, product_name, category
ORDER BY total_sales DESC NULLS LAST, product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 10
