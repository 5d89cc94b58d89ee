SELECT CAST(SUM(CASE WHEN row_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_row_ids,
       CAST(SUM(CASE WHEN order_id IS NULL OR order_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_order_ids,
       CAST(SUM(CASE WHEN order_date IS NULL OR order_date = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_order_dates,
       CAST(SUM(CASE WHEN customer_id IS NULL OR customer_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_customer_ids,
       CAST(SUM(CASE WHEN product_id IS NULL OR product_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_product_ids,
       CAST(SUM(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_sales,
       CAST(SUM(CASE WHEN profit IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_profits
FROM order_lines
