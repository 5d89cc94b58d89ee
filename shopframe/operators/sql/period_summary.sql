SELECT COUNT(*) AS sales_count_2017, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales_2017
FROM order_lines
WHERE CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
