SELECT category, sub_category,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       CAST(SUM(quantity) AS BIGINT) AS total_quantity_sold
FROM order_lines GROUP BY category, sub_category
ORDER BY category ASC NULLS FIRST, total_sales DESC NULLS LAST, sub_category ASC NULLS FIRST
