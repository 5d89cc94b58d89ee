WITH present AS (
  SELECT * REPLACE (CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^\s+|\s+$', '', 'g'), '(?s)^(\d{4}-\d{2}-\d{2})(?:[ T].*)?$', 1), '%Y-%m-%d') AS DATE) AS order_date,
    CASE WHEN regexp_replace(customer_id, '^\s+|\s+$', '', 'g') <> '' THEN customer_id END AS customer_id,
    CASE WHEN regexp_replace(customer_name, '^\s+|\s+$', '', 'g') <> '' THEN customer_name END AS customer_name,
    CASE WHEN regexp_replace(segment, '^\s+|\s+$', '', 'g') <> '' THEN segment END AS segment,
    CASE WHEN regexp_replace(region, '^\s+|\s+$', '', 'g') <> '' THEN region END AS region) FROM order_lines
), orders AS (
  SELECT order_id,
    CASE WHEN COUNT(DISTINCT order_date) = 1 THEN MIN(order_date) END AS order_date,
    CASE WHEN COUNT(DISTINCT customer_id) = 1 THEN MIN(customer_id) END AS customer_id,
    CASE WHEN COUNT(DISTINCT customer_name) = 1 THEN MIN(customer_name) END AS customer_name,
    CASE WHEN COUNT(DISTINCT segment) = 1 THEN MIN(segment) END AS segment,
    CASE WHEN COUNT(DISTINCT region) = 1 THEN MIN(region) END AS region
  FROM present WHERE regexp_replace(order_id, '^\s+|\s+$', '', 'g') <> '' GROUP BY order_id
)
SELECT p.* REPLACE (
    COALESCE(p.order_date, o.order_date) AS order_date,
    COALESCE(p.customer_id, o.customer_id) AS customer_id,
    COALESCE(p.customer_name, o.customer_name) AS customer_name,
    COALESCE(p.segment, o.segment) AS segment,
    COALESCE(p.region, o.region) AS region),
  list_filter([CASE WHEN p.order_date IS NULL AND o.order_date IS NOT NULL THEN 'order_date' END,
    CASE WHEN p.customer_id IS NULL AND o.customer_id IS NOT NULL THEN 'customer_id' END,
    CASE WHEN p.customer_name IS NULL AND o.customer_name IS NOT NULL THEN 'customer_name' END,
    CASE WHEN p.segment IS NULL AND o.segment IS NOT NULL THEN 'segment' END,
    CASE WHEN p.region IS NULL AND o.region IS NOT NULL THEN 'region' END], lambda x: x IS NOT NULL) AS repaired_columns
FROM present p LEFT JOIN orders o ON p.order_id = o.order_id
