-- Per distributor: its earliest sale after the cutoff (any status) and its number of
-- such sales, over the latest version of each sale that falls after the cutoff.
WITH parsed AS (
  SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fechaVenta
  FROM ventas),
silver AS (
  SELECT * FROM parsed WHERE fechaVenta > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1)
SELECT id_distribuidor, min(fechaVenta) AS FechaActivacion, count(*) AS sales
FROM silver WHERE id_distribuidor IS NOT NULL
GROUP BY id_distribuidor
