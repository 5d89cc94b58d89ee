SELECT product_id, COUNT(*) AS line_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       COUNT(DISTINCT order_id) AS order_count, COUNT(DISTINCT customer_id) AS customer_count
FROM order_lines WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id
