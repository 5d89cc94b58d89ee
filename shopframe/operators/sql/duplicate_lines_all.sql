SELECT order_id, product_id, COUNT(*) AS line_occurrences, COUNT(DISTINCT row_id) AS distinct_row_ids,
       CAST(SUM(quantity) AS BIGINT) AS total_qty_for_product
FROM order_lines GROUP BY order_id, product_id
HAVING COUNT(*) > 1
