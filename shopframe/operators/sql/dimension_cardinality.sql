SELECT COUNT(DISTINCT category) AS unique_categories,
       COUNT(DISTINCT sub_category) AS unique_sub_categories,
       COUNT(DISTINCT region) AS unique_regions,
       COUNT(DISTINCT customer_id) AS unique_customers,
       COUNT(DISTINCT product_id) AS unique_products
FROM order_lines
