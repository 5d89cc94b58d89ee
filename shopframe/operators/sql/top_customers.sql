SELECT customer_id, customer_name, segment,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_spend, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       COUNT(DISTINCT order_id) AS total_orders
FROM order_lines GROUP BY customer_id, customer_name, segment
ORDER BY total_spend DESC NULLS LAST, customer_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, segment ASC NULLS FIRST
LIMIT 10
