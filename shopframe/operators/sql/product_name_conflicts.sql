SELECT product_id, COUNT(DISTINCT product_name) AS name_count, COUNT(DISTINCT category) AS category_count,
       coalesce(list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)), []::VARCHAR[]) AS names
FROM order_lines
WHERE product_id IS NOT NULL AND product_id <> ''
GROUP BY product_id HAVING COUNT(DISTINCT product_name) >= 2 OR COUNT(DISTINCT category) >= 2
