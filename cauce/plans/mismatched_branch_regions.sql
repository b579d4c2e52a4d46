-- Active branches whose own region differs from their active zone's region.
WITH b AS (
  SELECT * FROM sucursales WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_sucursal ORDER BY batch_time DESC) = 1),
z AS (
  SELECT * FROM zonas WHERE replace(replace(estatus, chr(13), ''), chr(10), '') = 'ACTIVO'
  QUALIFY row_number() OVER (PARTITION BY id_zona ORDER BY batch_time DESC) = 1),
r AS (
  SELECT * FROM regiones
  QUALIFY row_number() OVER (PARTITION BY id_region ORDER BY batch_time DESC) = 1)
SELECT b.id_sucursal, b.id_region AS branch_region, z.id_region AS zone_region,
       r.descripcionRegion AS report_region
FROM b LEFT JOIN z ON z.id_zona = b.id_zona LEFT JOIN r ON r.id_region = z.id_region
WHERE b.id_region IS DISTINCT FROM z.id_region
