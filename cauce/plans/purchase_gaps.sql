-- Previous sale of the same distributor (by date, then id) and the whole seconds elapsed.
WITH parsed AS (
  SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fecha
  FROM ventas),
silver AS (
  SELECT * FROM parsed WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1)
SELECT id_venta, id_distribuidor,
       lag(id_venta) OVER w AS prev_id_venta,
       CAST(floor(epoch_us(fecha - lag(fecha) OVER w) / 1000000) AS BIGINT) AS gap_seconds
FROM silver WHERE id_distribuidor IS NOT NULL
WINDOW w AS (PARTITION BY id_distribuidor ORDER BY fecha, id_venta)
