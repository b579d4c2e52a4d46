-- Silver prospects whose current bronze row fails the prospect rule.
WITH silver AS (
  SELECT id_prospecto FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  GROUP BY id_prospecto),
cur AS (
  SELECT * FROM prospectos
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1)
SELECT c.id_prospecto, c.estatus AS current_estatus, c.updated_at AS current_updated_at
FROM cur c JOIN silver s USING (id_prospecto)
WHERE NOT coalesce(replace(replace(c.estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
                   AND c.updated_at > '2024-01-01 00:00:00', false)
