-- Current sales: per id_venta the row of its latest extract, dates parsed only when they
-- match yyyy-MM-dd HH:mm:ss.S with exactly one fractional digit.
SELECT
  id_venta,
  CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
       THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(substr(created_at, 21, 1) AS BIGINT) * 100000) END AS created_at,
  CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
       THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fechaVenta,
  id_producto, precioProducto, cantidad, id_distribuidor, fechaact_de_ref, id_cliente, estatus
FROM ventas
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1
