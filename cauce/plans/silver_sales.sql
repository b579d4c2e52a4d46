-- Silver sales: per id_venta the latest version whose parsed sale date is after the cutoff.
WITH parsed AS (
  SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fechaVenta
  FROM ventas)
SELECT id_venta, fechaVenta, id_distribuidor FROM parsed
WHERE fechaVenta > TIMESTAMP '2024-01-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1
