SELECT COUNT(*) AS high_value_count, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS high_value_sales_total
FROM order_lines WHERE sales > 1000
