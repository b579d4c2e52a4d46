-- Monthly sales, units and exact revenue per distributor over current sales.
SELECT id_distribuidor, strftime(fechaVenta, '%Y-%m') AS sale_month, count(*) AS sales,
       coalesce(sum(cantidad), 0) AS units,
       coalesce(sum(CASE WHEN regexp_full_match(precioProducto, '[0-9]+([.][0-9]{1,2})?')
                          AND cantidad IS NOT NULL
                         THEN CAST(precioProducto AS DECIMAL(24, 2)) * cantidad END), 0)
         AS revenue
FROM current_sales WHERE id_distribuidor IS NOT NULL AND fechaVenta IS NOT NULL GROUP BY ALL
