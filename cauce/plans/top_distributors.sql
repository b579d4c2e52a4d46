-- The ten distributors with the most sales after the cutoff, with their current prospect.
WITH parsed AS (
  SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fecha
  FROM ventas),
silver AS (
  SELECT * FROM parsed WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1),
counts AS (
  SELECT id_distribuidor, count(*) AS sales FROM silver
  WHERE id_distribuidor IS NOT NULL GROUP BY ALL
  ORDER BY sales DESC, id_distribuidor LIMIT 10),
owners AS (
  SELECT * FROM distribuidores
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY c.sales DESC, c.id_distribuidor) AS INTEGER) AS rank,
       c.id_distribuidor, c.sales, o.id_prospecto
FROM counts c LEFT JOIN owners o USING (id_distribuidor)
