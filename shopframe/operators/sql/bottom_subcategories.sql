SELECT sub_category, category, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit
FROM order_lines GROUP BY sub_category, category
ORDER BY total_profit ASC NULLS FIRST, sub_category ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 5
