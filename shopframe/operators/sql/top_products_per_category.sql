WITH g AS (
  SELECT category, product_id, CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales
  FROM order_lines WHERE category IS NOT NULL AND product_id IS NOT NULL
  GROUP BY category, product_id
), r AS (
  SELECT category, CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_id ASC) AS INTEGER) AS sales_rank,
         product_id, total_sales
  FROM g
)
SELECT * FROM r WHERE sales_rank <= 3 ORDER BY category, sales_rank
