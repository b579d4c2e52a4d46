-- Current sales per UTC sale month (NULL dates in their own partition).
SELECT strftime(fechaVenta, '%Y-%m') AS sale_month, count(*) AS row_count
FROM current_sales GROUP BY ALL
