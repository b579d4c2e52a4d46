-- Distinct prospects at each stage from capture to first sale.
WITH cur AS (SELECT DISTINCT id_prospecto FROM prospectos),
active AS (
  SELECT * FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
assign AS (
  SELECT * FROM (SELECT *,
    CASE WHEN regexp_full_match(fechaAsignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaAsignacion, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaAsignacion, 21, 1) AS BIGINT) * 100000) END AS fecha
    FROM referidos_asignaciones) WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_asignacion ORDER BY batch_time DESC) = 1),
dist AS (
  SELECT * FROM distribuidores
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'activo'
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1),
sales AS (
  SELECT * FROM (SELECT *,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S') END AS fecha
    FROM ventas) WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1)
SELECT 'captured' AS stage, count(*) AS prospects FROM cur
UNION ALL SELECT 'active', count(*) FROM active
UNION ALL SELECT 'assigned', count(*) FROM active
  WHERE id_referido IN (SELECT id_referido FROM assign WHERE id_referido IS NOT NULL)
UNION ALL SELECT 'distributor', count(*) FROM active
  WHERE id_prospecto IN (SELECT id_prospecto FROM dist WHERE id_prospecto IS NOT NULL)
UNION ALL SELECT 'activated', count(*) FROM active
  WHERE id_prospecto IN (SELECT d.id_prospecto FROM dist d JOIN sales s
                         ON s.id_distribuidor = d.id_distribuidor)
