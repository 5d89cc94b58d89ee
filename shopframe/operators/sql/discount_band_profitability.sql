SELECT discount, COUNT(*) AS order_line_count,
       CAST(ROUND(SUM(sales), 2) AS DOUBLE) AS total_sales, CAST(ROUND(SUM(profit), 2) AS DOUBLE) AS total_profit,
       ROUND(SUM(profit) * 100 / NULLIF(SUM(sales), 0), 2) AS profit_margin_percentage,
       COUNT(*) FILTER (WHERE profit < 0) AS loss_line_count
FROM order_lines GROUP BY discount
