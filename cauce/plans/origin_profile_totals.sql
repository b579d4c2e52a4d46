-- Distinct report prospects per (ORIGEN, PERFIL), per ORIGEN, per PERFIL and overall,
-- labelled by level (gold as a view).
SELECT CASE grouping(ORIGEN, PERFIL) WHEN 0 THEN 'both' WHEN 1 THEN 'origen'
            WHEN 2 THEN 'perfil' ELSE 'total' END AS level,
       ORIGEN, PERFIL, count(DISTINCT ID) AS prospects
FROM gold GROUP BY GROUPING SETS ((ORIGEN, PERFIL), (ORIGEN), (PERFIL), ())
