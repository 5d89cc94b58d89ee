SELECT customer_id, COUNT(DISTINCT customer_name) AS name_count,
       list_sort(list(DISTINCT customer_name)) AS names, COUNT(*) AS line_count
FROM order_lines
WHERE customer_id IS NOT NULL AND customer_id <> '' AND customer_name IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT customer_name) >= 2
