SELECT category, COUNT(*) AS order_line_count,
       COUNT(*) FILTER (WHERE coalesce(sales < 0, false) OR coalesce(quantity < 0, false)) AS return_lines,
       CAST(coalesce(SUM(CASE WHEN quantity < 0 THEN -quantity END), 0) AS BIGINT) AS returned_units,
       CAST(ROUND(SUM(CASE WHEN sales < 0 THEN -sales END), 2) AS DOUBLE) AS returned_sales,
       ROUND(COUNT(*) FILTER (WHERE coalesce(sales < 0, false) OR coalesce(quantity < 0, false)) / COUNT(*), 4) AS return_share
FROM order_lines GROUP BY category
ORDER BY return_lines DESC, category ASC NULLS FIRST
