-- Assignments per affiliation user (NULL user its own group) and distinct active
-- prospects whose referral id one of the user's assignments carries.
WITH parsed AS (
  SELECT id_asignacion, id_referido, id_usuarioAfiliacion, batch_time,
    CASE WHEN regexp_full_match(fechaAsignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaAsignacion, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaAsignacion, 21, 1) AS BIGINT) * 100000) END AS fecha
  FROM referidos_asignaciones),
assign AS (
  SELECT * FROM parsed WHERE fecha > TIMESTAMP '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_asignacion ORDER BY batch_time DESC) = 1),
users AS (
  SELECT * FROM afiliacion_usuarios
  QUALIFY row_number() OVER (PARTITION BY id_usuarioAfiliacion ORDER BY batch_time DESC) = 1),
prospects AS (
  SELECT * FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
counts AS (SELECT id_usuarioAfiliacion, count(*) AS assignments FROM assign GROUP BY ALL),
reached AS (
  SELECT a.id_usuarioAfiliacion, count(DISTINCT p.id_prospecto) AS prospects
  FROM assign a JOIN prospects p ON p.id_referido = a.id_referido GROUP BY ALL)
SELECT c.id_usuarioAfiliacion, u.nombreUsuario, c.assignments, coalesce(r.prospects, 0) AS prospects
FROM counts c
LEFT JOIN reached r ON r.id_usuarioAfiliacion IS NOT DISTINCT FROM c.id_usuarioAfiliacion
LEFT JOIN users u ON u.id_usuarioAfiliacion = c.id_usuarioAfiliacion
