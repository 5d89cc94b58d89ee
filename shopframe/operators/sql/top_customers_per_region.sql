WITH g AS (
  SELECT region, customer_id, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_spend,
         COUNT(DISTINCT order_id) AS total_orders
  FROM order_lines WHERE region IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> ''
  GROUP BY region, customer_id
), r AS (
  SELECT region, CAST(ROW_NUMBER() OVER (PARTITION BY region ORDER BY total_spend DESC NULLS LAST, customer_id ASC) AS INTEGER) AS spend_rank,
         customer_id, total_spend, total_orders
  FROM g
)
SELECT * FROM r WHERE spend_rank <= 5 ORDER BY region, spend_rank
