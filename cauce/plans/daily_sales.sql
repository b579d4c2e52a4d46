-- Sales and units per UTC sale day over the current sales (current_sales as a view).
SELECT CAST(fechaVenta AS DATE) AS sale_day, count(*) AS sales,
       coalesce(sum(cantidad), 0) AS units
FROM current_sales WHERE fechaVenta IS NOT NULL GROUP BY ALL
