WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS month
  FROM order_lines
  WHERE customer_id IS NOT NULL AND customer_id <> '' AND CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) IS NOT NULL
), first AS (
  SELECT customer_id, MIN(month) AS cohort FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort, COUNT(*) AS cohort_size FROM first GROUP BY cohort
), counts AS (
  SELECT f.cohort, CAST(datediff('month', f.cohort, a.month) AS INTEGER) AS months_since_first,
         COUNT(*) AS active_customers
  FROM active a JOIN first f USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(c.cohort, '%Y-%m') AS cohort_month, c.months_since_first, c.active_customers, s.cohort_size,
       ROUND(c.active_customers / s.cohort_size, 4) AS retention_rate
FROM counts c JOIN sizes s USING (cohort)
ORDER BY cohort_month, months_since_first
