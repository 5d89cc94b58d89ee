WITH m AS (
  SELECT date_trunc('month', CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS month_start, SUM(sales) AS s
  FROM order_lines WHERE CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NOT NULL GROUP BY 1
)
SELECT strftime(month_start, '%Y-%m') AS order_month,
       CAST(ROUND(s, 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM(s) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_sales
FROM m ORDER BY order_month
