SELECT order_id, product_id, COUNT(*) AS line_occurrences, CAST(SUM(quantity) AS BIGINT) AS total_qty_for_product
FROM order_lines GROUP BY order_id, product_id
HAVING COUNT(*) > 1
ORDER BY line_occurrences DESC, order_id ASC NULLS FIRST, product_id ASC NULLS FIRST
LIMIT 10
