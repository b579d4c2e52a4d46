-- Days from first assignment to first activation per prospect (gold as a view).
SELECT ID, first_assigned, first_activation,
       epoch_us(first_activation - first_assigned) / 1e6 / 86400.0 AS days
FROM (SELECT ID, min(FECHA_ASIGNACION) AS first_assigned,
             min(FECHA_ACTIVACION) AS first_activation FROM gold GROUP BY ID)
WHERE first_assigned IS NOT NULL AND first_activation IS NOT NULL
