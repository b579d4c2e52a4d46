-- Distinct report prospects and activated ones per referral source (gold as a view).
SELECT ORIGEN, count(DISTINCT ID) AS prospects,
       count(DISTINCT ID) FILTER (WHERE FECHA_ACTIVACION IS NOT NULL) AS activated,
       count(DISTINCT ID) FILTER (WHERE FECHA_ACTIVACION IS NOT NULL) / count(DISTINCT ID)
         AS rate
FROM gold GROUP BY ORIGEN
