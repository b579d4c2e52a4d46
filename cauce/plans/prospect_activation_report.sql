-- The gold report from the silver tables, each the latest passing version per key.
WITH
ts_sales AS (
  SELECT id_venta, id_distribuidor,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fechaVenta,
    batch_time
  FROM ventas),
s_sales AS (
  SELECT * FROM ts_sales WHERE fechaVenta > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1),
ts_assign AS (
  SELECT id_asignacion, id_referido,
    CASE WHEN regexp_full_match(fechaAsignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaAsignacion, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaAsignacion, 21, 1) AS BIGINT) * 100000) END AS fechaAsignacion,
    batch_time
  FROM referidos_asignaciones),
s_assign AS (
  SELECT * FROM ts_assign WHERE fechaAsignacion > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_asignacion ORDER BY batch_time DESC) = 1),
s_dist AS (
  SELECT * FROM distribuidores
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'activo'
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1),
s_branch AS (
  SELECT * FROM sucursales
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_sucursal ORDER BY batch_time DESC) = 1),
s_zone AS (
  SELECT * FROM zonas
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_zona ORDER BY batch_time DESC) = 1),
s_region AS (
  SELECT * FROM regiones
  QUALIFY row_number() OVER (PARTITION BY id_region ORDER BY batch_time DESC) = 1),
s_origin AS (
  SELECT * FROM referidos_origenes WHERE estatus = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_origen ORDER BY batch_time DESC) = 1),
s_profile AS (
  SELECT * FROM distribuidores_perfiles WHERE estatus = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_perfil ORDER BY batch_time DESC) = 1),
s_prospect AS (
  SELECT *, coalesce(segundoNombre, '') AS segundo FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
first_sale AS (
  SELECT id_distribuidor, min(fechaVenta) AS FechaActivacion
  FROM s_sales WHERE id_distribuidor IS NOT NULL GROUP BY id_distribuidor)
SELECT
  p.id_prospecto AS ID,
  concat_ws(' ', p.primerNombre, nullif(p.segundo, ''), p.primerApellido, p.segundoApellido)
    AS NOMBRE_PROSPECTO,
  o.descripcionOrigen AS ORIGEN,
  f.descripcionPerfil AS PERFIL,
  b.descripcionSucursal AS SUCURSAL,
  z.descripcionZona AS ZONA,
  r.descripcionRegion AS REGION,
  a.fechaAsignacion AS FECHA_ASIGNACION,
  p.created_at AS FECHA_CAPTURA,
  fs.FechaActivacion AS FECHA_ACTIVACION
FROM s_prospect p
LEFT JOIN s_branch b ON b.id_sucursal = p.id_sucursal
LEFT JOIN s_zone z ON z.id_zona = b.id_zona
LEFT JOIN s_region r ON r.id_region = z.id_region
LEFT JOIN s_origin o ON o.id_origen = p.id_origen
LEFT JOIN s_profile f ON f.id_perfil = p.id_perfil
LEFT JOIN s_assign a ON a.id_referido = p.id_referido
LEFT JOIN s_dist d ON d.id_prospecto = p.id_prospecto
LEFT JOIN first_sale fs ON fs.id_distribuidor = d.id_distribuidor
