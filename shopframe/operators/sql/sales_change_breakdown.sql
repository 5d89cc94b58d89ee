WITH dated AS (
  SELECT category, product_id, YEAR(CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE)) AS y, sales, quantity FROM order_lines
), yearly AS (
  SELECT category, product_id, y, COALESCE(SUM(sales), 0) AS s, COALESCE(SUM(quantity), 0) AS u
  FROM dated WHERE y IS NOT NULL GROUP BY category, product_id, y
), pairs AS (
  SELECT COALESCE(n.y, o.y + 1) AS y, CASE WHEN n.y IS NULL THEN o.category ELSE n.category END AS category,
         COALESCE(n.s, 0) AS s, COALESCE(n.u, 0)::DOUBLE AS u, COALESCE(o.s, 0) AS os, COALESCE(o.u, 0)::DOUBLE AS ou
  FROM yearly n FULL JOIN yearly o
    ON n.category IS NOT DISTINCT FROM o.category AND n.product_id IS NOT DISTINCT FROM o.product_id AND n.y = o.y + 1
)
SELECT category, CAST(y AS INTEGER) AS order_year, CAST(ROUND(SUM(os), 2) AS DOUBLE) AS previous_sales, CAST(ROUND(SUM(s), 2) AS DOUBLE) AS total_sales,
       ROUND(SUM(CASE WHEN u > 0 AND ou > 0 THEN (u - ou) * os::DOUBLE / ou ELSE 0 END), 2) AS volume_effect,
       ROUND(SUM(CASE WHEN u > 0 AND ou > 0 THEN (s / u - os / ou) * u ELSE 0 END), 2) AS price_effect,
       CAST(ROUND(SUM(CASE WHEN u > 0 AND ou > 0 THEN 0 ELSE s END), 2) AS DOUBLE) AS new_effect,
       CAST(ROUND(SUM(CASE WHEN u > 0 AND ou > 0 THEN 0 ELSE -os END), 2) AS DOUBLE) AS lost_effect
FROM pairs WHERE y > (SELECT MIN(y) FROM yearly) AND y <= (SELECT MAX(y) FROM yearly) GROUP BY category, y
