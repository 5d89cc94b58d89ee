WITH totals AS (
  SELECT product_id, COALESCE(SUM(sales), 0) AS total FROM order_lines WHERE product_id <> '' GROUP BY product_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY total DESC, product_id) AS place,
         SUM(GREATEST(total, 0)) OVER (ORDER BY total DESC, product_id ROWS UNBOUNDED PRECEDING) AS reached,
         SUM(GREATEST(total, 0)) OVER () AS whole
  FROM totals
)
SELECT product_id, CAST(ROUND(total, 2) AS DOUBLE) AS total_sales, place AS sales_rank,
       CASE WHEN whole > 0 THEN ROUND(reached / whole, 4) END AS cumulative_share,
       CASE WHEN total <= 0 THEN 'C' WHEN reached - total < 0.80 * whole THEN 'A' WHEN reached - total < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
