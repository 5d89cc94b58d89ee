SELECT CAST(SUM(CASE WHEN sales <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_or_negative_sales,
       CAST(SUM(CASE WHEN quantity <= 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_or_negative_quantity
FROM order_lines
