-- Current prospects: per id_prospecto the row of its latest extract, as staged.
SELECT id_prospecto, created_at, updated_at, id_origen, id_referido, primerNombre,
       segundoNombre, primerApellido, segundoApellido, curpProspecto, rfcProspecto, telefono,
       correo, direccion, salario, id_perfil, id_sucursal, resultado_historialCredito, estatus
FROM prospectos
QUALIFY row_number() OVER (PARTITION BY id_prospecto ORDER BY batch_time DESC) = 1
