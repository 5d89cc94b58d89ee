WITH dated AS (
  SELECT category, CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS day, sales FROM order_lines
), days AS (
  SELECT CAST(unnest(generate_series(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM dated
), daily AS (
  SELECT c.category, d.day, COALESCE(SUM(l.sales), 0) AS s
  FROM (SELECT DISTINCT category FROM dated WHERE day IS NOT NULL) c CROSS JOIN days d
  LEFT JOIN dated l ON l.category IS NOT DISTINCT FROM c.category AND l.day = d.day GROUP BY 1, 2
), past AS (
  SELECT *, ROW_NUMBER() OVER w AS n, AVG(s) OVER b AS mean, STDDEV_SAMP(s) OVER b AS spread, MIN(s) OVER b = MAX(s) OVER b AS flat, MIN(s) OVER b AS usual
  FROM daily WINDOW w AS (PARTITION BY category ORDER BY day), b AS (PARTITION BY category ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT category, day AS order_date, CAST(ROUND(s, 2) AS DOUBLE) AS daily_sales, ROUND(mean, 2) AS expected_sales,
       CASE WHEN NOT flat THEN (s - mean) / spread END AS deviation,
       CASE WHEN flat THEN s <> usual ELSE ABS((s - mean) / spread) > 3 END AS is_anomaly
FROM past WHERE n > 28
