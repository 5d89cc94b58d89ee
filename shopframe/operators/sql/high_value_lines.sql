SELECT row_id, order_id, customer_name, CAST(sales AS DOUBLE) AS sales, CAST(profit AS DOUBLE) AS profit
FROM order_lines
WHERE region = 'West' AND category = 'Technology' AND sales > 500
ORDER BY order_lines.sales DESC, row_id ASC NULLS FIRST
