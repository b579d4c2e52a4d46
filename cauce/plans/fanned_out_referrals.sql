-- Referrals with two or more current assignments, and their first and last dates.
WITH cur AS (
  SELECT id_referido,
    CASE WHEN regexp_full_match(fechaAsignacion, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaAsignacion, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaAsignacion, 21, 1) AS BIGINT) * 100000) END AS fecha
  FROM referidos_asignaciones
  QUALIFY row_number() OVER (PARTITION BY id_asignacion ORDER BY batch_time DESC) = 1)
SELECT id_referido, count(*) AS assignments, min(fecha) AS first_assigned,
       max(fecha) AS last_assigned
FROM cur WHERE id_referido IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
