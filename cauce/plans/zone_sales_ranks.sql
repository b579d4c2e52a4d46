-- Competition rank of each silver distributor's silver sales within its prospect's zone.
WITH d AS (
  SELECT * FROM distribuidores WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'activo'
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1),
p AS (
  SELECT * FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
b AS (
  SELECT * FROM sucursales WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_sucursal ORDER BY batch_time DESC) = 1),
s AS (
  SELECT * FROM (SELECT id_venta, id_distribuidor, batch_time,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S') END AS fecha
    FROM ventas) WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1),
counts AS (SELECT id_distribuidor, count(*) AS n FROM s GROUP BY ALL),
zoned AS (
  SELECT b.id_zona, d.id_distribuidor, coalesce(c.n, 0) AS sales
  FROM d JOIN p ON p.id_prospecto = d.id_prospecto JOIN b ON b.id_sucursal = p.id_sucursal
  LEFT JOIN counts c ON c.id_distribuidor = d.id_distribuidor
  WHERE b.id_zona IS NOT NULL)
SELECT id_zona, id_distribuidor, sales,
       CAST(rank() OVER (PARTITION BY id_zona ORDER BY sales DESC) AS INTEGER) AS zone_rank
FROM zoned
