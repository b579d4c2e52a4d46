-- The report over all extracts; an ID is updated if the extracts before the latest one
-- already put it in the report, else inserted.
SELECT gold.*, CASE WHEN ID IN (
  SELECT id_prospecto FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
    AND batch_time < (SELECT max(batch_time) FROM (
      SELECT batch_time FROM prospectos UNION ALL
      SELECT batch_time FROM sucursales UNION ALL
      SELECT batch_time FROM zonas UNION ALL
      SELECT batch_time FROM regiones UNION ALL
      SELECT batch_time FROM referidos_origenes UNION ALL
      SELECT batch_time FROM distribuidores_perfiles UNION ALL
      SELECT batch_time FROM referidos_asignaciones UNION ALL
      SELECT batch_time FROM distribuidores UNION ALL
      SELECT batch_time FROM ventas))
) THEN 'updated' ELSE 'inserted' END AS change
FROM gold
