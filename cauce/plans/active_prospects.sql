-- Silver prospects: per id_prospecto the latest version whose status, with CR and LF
-- deleted, is ACTIVO and whose update time sorts after the cutoff as text.
WITH passing AS (
  SELECT *,
         coalesce(segundoNombre, '') AS segundo
  FROM prospectos
  WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
    AND updated_at > '2024-01-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1
)
SELECT id_prospecto, id_referido, created_at, id_origen, id_perfil, primerNombre,
       segundo AS segundoNombre, primerApellido, segundoApellido, id_sucursal,
       concat_ws(' ', primerNombre, nullif(segundo, ''), primerApellido, segundoApellido)
         AS NombreCompleto
FROM passing
