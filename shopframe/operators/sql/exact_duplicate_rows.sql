SELECT row_id, order_id, product_id, ingested_at, COUNT(*) AS copies
FROM order_lines
GROUP BY row_id, order_id, order_date, customer_id, customer_name, segment, region, product_id,
         product_name, category, sub_category, sales, quantity, discount, profit, ingested_at
HAVING COUNT(*) > 1
