SELECT COUNT(*) AS west_region_count, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS west_region_sales
FROM order_lines WHERE region = 'West'
