SELECT lines_per_order, COUNT(*) AS order_count
FROM (SELECT order_id, COUNT(*) AS lines_per_order FROM order_lines
      WHERE order_id IS NOT NULL AND order_id <> '' GROUP BY order_id)
GROUP BY lines_per_order ORDER BY lines_per_order
