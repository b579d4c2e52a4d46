-- Position of each silver sale among its distributor's, by date then id.
SELECT id_venta, id_distribuidor, fechaVenta,
       row_number() OVER (PARTITION BY id_distribuidor ORDER BY fechaVenta, id_venta) AS running_sales
FROM current_sales_after_cutoff WHERE id_distribuidor IS NOT NULL
