WITH merged AS (
  SELECT * EXCLUDE (ingested_at), MIN(ingested_at) AS ingested_at FROM order_lines GROUP BY ALL
), votes AS (
  UNPIVOT (SELECT 'customer' AS kind, customer_id AS id, customer_name, segment, NULL::VARCHAR AS product_name, NULL::VARCHAR AS category, NULL::VARCHAR AS sub_category FROM merged
           UNION ALL SELECT 'product', product_id, NULL, NULL, product_name, category, sub_category FROM merged)
  ON customer_name, segment, product_name, category, sub_category INTO NAME field VALUE v
), chosen AS (
  SELECT kind, id, field, v FROM votes GROUP BY kind, id, field, v
  QUALIFY ROW_NUMBER() OVER (PARTITION BY kind, id, field ORDER BY COUNT(*) DESC, v) = 1
), names AS (
  SELECT kind, id, MAX(v) FILTER (field = 'customer_name') AS customer_name, MAX(v) FILTER (field = 'segment') AS segment,
         MAX(v) FILTER (field = 'product_name') AS product_name, MAX(v) FILTER (field = 'category') AS category, MAX(v) FILTER (field = 'sub_category') AS sub_category
  FROM chosen WHERE regexp_replace(id, '\s+', '', 'g') <> '' GROUP BY kind, id
)
SELECT m.row_id, m.order_id, CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS order_date, m.customer_id,
       CASE WHEN c.id IS NULL THEN m.customer_name ELSE c.customer_name END AS customer_name,
       CASE WHEN c.id IS NULL THEN m.segment ELSE c.segment END AS segment,
       upper(substr(regexp_replace(region, '^\s+|\s+$', '', 'g'), 1, 1)) || lower(substr(regexp_replace(region, '^\s+|\s+$', '', 'g'), 2)) AS region,
       m.product_id, CASE WHEN p.id IS NULL THEN m.product_name ELSE p.product_name END AS product_name,
       CASE WHEN p.id IS NULL THEN m.category ELSE p.category END AS category,
       CASE WHEN p.id IS NULL THEN m.sub_category ELSE p.sub_category END AS sub_category,
       m.sales, m.quantity, m.discount, m.profit, m.ingested_at
FROM merged m LEFT JOIN names c ON c.kind = 'customer' AND c.id = m.customer_id LEFT JOIN names p ON p.kind = 'product' AND p.id = m.product_id
