WITH c AS (SELECT COUNT(*) AS n FROM order_lines),
cols(position, column_name, data_type) AS (VALUES
  (1, 'row_id', 'bigint'), (2, 'order_id', 'string'), (3, 'order_date', 'string'), (4, 'customer_id', 'string'),
  (5, 'customer_name', 'string'), (6, 'segment', 'string'), (7, 'region', 'string'), (8, 'product_id', 'string'),
  (9, 'product_name', 'string'), (10, 'category', 'string'), (11, 'sub_category', 'string'),
  (12, 'sales', 'decimal(18,4)'), (13, 'quantity', 'int'), (14, 'discount', 'decimal(4,2)'),
  (15, 'profit', 'decimal(18,4)'), (16, 'ingested_at', 'timestamp')),
v AS (
  SELECT position, value FROM (
    SELECT CAST(row_id AS VARCHAR) AS "1", order_id AS "2", order_date AS "3", customer_id AS "4",
           customer_name AS "5", segment AS "6", region AS "7", product_id AS "8", product_name AS "9",
           category AS "10", sub_category AS "11", CAST(sales AS VARCHAR) AS "12", CAST(quantity AS VARCHAR) AS "13",
           CAST(discount AS VARCHAR) AS "14", CAST(profit AS VARCHAR) AS "15", CAST(ingested_at AS VARCHAR) AS "16"
    FROM order_lines
  ) UNPIVOT INCLUDE NULLS (value FOR position IN ("1", "2", "3", "4", "5", "6", "7", "8", "9", "10", "11", "12",
                                                 "13", "14", "15", "16"))
)
SELECT cols.position, cols.column_name, cols.data_type,
       COUNT(*) FILTER (WHERE v.value IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE v.value = '' AND cols.data_type = 'string') AS empty_count,
       COUNT(DISTINCT v.value) AS distinct_count,
       c.n AS row_count
FROM cols JOIN v ON CAST(v.position AS INTEGER) = cols.position, c
GROUP BY cols.position, cols.column_name, cols.data_type, c.n
ORDER BY cols.position
