SELECT COUNT(*) AS tech_count, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS tech_sales,
       ROUND(AVG(profit), 2) AS tech_avg_profit
FROM order_lines WHERE category = 'Technology'
