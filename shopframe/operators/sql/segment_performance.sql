SELECT segment, COUNT(*) AS order_line_count, COUNT(DISTINCT customer_id) AS customer_count,
       COUNT(DISTINCT order_id) AS order_count,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       ROUND(SUM(profit) * 100 / NULLIF(SUM(sales), 0), 2) AS profit_margin_percentage
FROM order_lines GROUP BY segment
