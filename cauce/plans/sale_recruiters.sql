-- Each current sale with the latest assignment, at or before the sale, of the referral that
-- its distributor's prospect came from.
WITH sellers AS (
  SELECT id_distribuidor, id_prospecto FROM distribuidores
  QUALIFY row_number() OVER (PARTITION BY id_distribuidor ORDER BY batch_time DESC) = 1),
people AS (
  SELECT id_prospecto, id_referido FROM prospectos
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
latest AS (
  SELECT * FROM referidos_asignaciones
  QUALIFY row_number() OVER (PARTITION BY id_asignacion ORDER BY batch_time DESC) = 1),
assigned AS (
  SELECT id_asignacion, id_usuarioAfiliacion, id_referido,
    CASE WHEN regexp_full_match(fechaAsignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaAsignacion, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaAsignacion, 21, 1) AS BIGINT) * 100000) END AS held_from
  FROM latest)
SELECT s.id_venta, a.id_asignacion, a.id_usuarioAfiliacion
FROM current_sales s
LEFT JOIN sellers d ON d.id_distribuidor = s.id_distribuidor
LEFT JOIN people p ON p.id_prospecto = d.id_prospecto
LEFT JOIN assigned a ON a.id_referido = p.id_referido AND a.held_from <= s.fechaVenta
QUALIFY row_number() OVER (PARTITION BY s.id_venta ORDER BY a.held_from DESC NULLS LAST, a.id_asignacion DESC) = 1
