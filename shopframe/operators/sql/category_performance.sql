SELECT category, COUNT(*) AS order_line_count, CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       ROUND(AVG(discount) * 100, 2) AS avg_discount_percentage
FROM order_lines GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS FIRST
