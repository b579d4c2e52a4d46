-- Report IDs on several rows, with the assignments and distributors that multiply them
-- (gold as a view; silver assignments and distributors recomputed here).
WITH assign AS (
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
prospect AS (
  SELECT * FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1),
repeated AS (SELECT ID, count(*) AS row_count FROM gold GROUP BY ID HAVING count(*) > 1)
SELECT r.ID, r.row_count,
       (SELECT count(*) FROM assign a WHERE a.id_referido = p.id_referido) AS assignments,
       (SELECT count(*) FROM dist d WHERE d.id_prospecto = r.ID) AS distributors
FROM repeated r LEFT JOIN prospect p ON p.id_prospecto = r.ID
