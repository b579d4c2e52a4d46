-- Current sales marked by what the latest extract did to each key: inserted (first seen
-- there), updated (also in an earlier extract) or kept (not in the latest extract).
SELECT c.*,
  CASE WHEN NOT EXISTS (SELECT 1 FROM ventas v WHERE v.id_venta = c.id_venta
                        AND v.batch_time = (SELECT max(batch_time) FROM ventas)) THEN 'kept'
       WHEN EXISTS (SELECT 1 FROM ventas v WHERE v.id_venta = c.id_venta
                    AND v.batch_time < (SELECT max(batch_time) FROM ventas)) THEN 'updated'
       ELSE 'inserted' END AS change
FROM current_sales c
