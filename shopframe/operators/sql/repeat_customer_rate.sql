WITH per AS (
  SELECT segment, CAST(year(CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS INTEGER) AS order_year, customer_id, COUNT(DISTINCT order_id) AS orders
  FROM order_lines
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT segment, order_year, COUNT(*) AS customers, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       ROUND(COUNT(*) FILTER (WHERE orders >= 2) / COUNT(*), 4) AS repeat_rate
FROM per GROUP BY 1, 2
ORDER BY segment ASC NULLS FIRST, order_year
