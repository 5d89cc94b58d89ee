SELECT customer_id, COUNT(DISTINCT order_id) AS order_count, COUNT(*) AS line_count,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_spend, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       MIN(CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS first_order_date, MAX(CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS last_order_date
FROM order_lines WHERE customer_id IS NOT NULL AND customer_id <> ''
GROUP BY customer_id
