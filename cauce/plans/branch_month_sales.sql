-- Silver sales and selling distributors per month and branch of the distributor's
-- silver prospect.
WITH s AS (
  SELECT * FROM (SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S') END AS fecha
    FROM ventas) WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1),
d AS (
  SELECT * FROM distribuidores WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'activo'
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1),
p AS (
  SELECT * FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
b AS (
  SELECT * FROM sucursales WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_sucursal ORDER BY batch_time DESC) = 1)
SELECT strftime(s.fecha, '%Y-%m') AS sale_month, b.id_sucursal, b.descripcionSucursal,
       count(*) AS sales, count(DISTINCT s.id_distribuidor) AS distributors
FROM s LEFT JOIN d ON d.id_distribuidor = s.id_distribuidor
LEFT JOIN p ON p.id_prospecto = d.id_prospecto
LEFT JOIN b ON b.id_sucursal = p.id_sucursal
WHERE s.id_distribuidor IS NOT NULL
GROUP BY ALL
