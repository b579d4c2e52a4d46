-- Distinct report prospects and activated ones per branch, zone and region.
SELECT SUCURSAL, ZONA, REGION, count(DISTINCT ID) AS prospects,
       count(DISTINCT ID) FILTER (WHERE FECHA_ACTIVACION IS NOT NULL) AS activated
FROM gold GROUP BY ALL
