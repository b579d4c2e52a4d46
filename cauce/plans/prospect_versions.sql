-- One row per version of each prospect: a staged row opens a version when it is the
-- key's first or differs from the previous row in any staged column.
WITH o AS (
  SELECT *,
    row_number() OVER w AS rn,
    lag(struct_pack(created_at, updated_at, id_origen, id_referido, primerNombre, segundoNombre,
                    primerApellido, segundoApellido, curpProspecto, rfcProspecto, telefono,
                    correo, direccion, salario, id_perfil, id_sucursal,
                    resultado_historialCredito, estatus)) OVER w AS prev,
    struct_pack(created_at, updated_at, id_origen, id_referido, primerNombre, segundoNombre,
                primerApellido, segundoApellido, curpProspecto, rfcProspecto, telefono, correo,
                direccion, salario, id_perfil, id_sucursal, resultado_historialCredito,
                estatus) AS cur
  FROM prospectos WINDOW w AS (PARTITION BY id_prospecto ORDER BY batch_time)),
v AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM cur)
SELECT id_prospecto, batch_time AS valid_from,
       lead(batch_time) OVER (PARTITION BY id_prospecto ORDER BY batch_time) AS valid_to,
       lead(batch_time) OVER (PARTITION BY id_prospecto ORDER BY batch_time) IS NULL AS is_current,
       estatus, updated_at, id_sucursal
FROM v
