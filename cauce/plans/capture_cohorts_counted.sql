-- Distinct report prospects per capture-month cohort and first-activation month.
SELECT cohort_month, activation_month, count(*) AS prospects
FROM (
  SELECT ID,
         CASE WHEN regexp_matches(min(FECHA_CAPTURA), '^[0-9]{4}-(0[1-9]|1[0-2])')
              THEN substr(min(FECHA_CAPTURA), 1, 7) END AS cohort_month,
         strftime(min(FECHA_ACTIVACION), '%Y-%m') AS activation_month
  FROM gold GROUP BY ID)
GROUP BY ALL
