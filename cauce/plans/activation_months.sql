-- Prospects by the UTC month of their first activation (gold as a view).
SELECT strftime(first_activation, '%Y-%m') AS activation_month, count(*) AS prospects
FROM (SELECT ID, min(FECHA_ACTIVACION) AS first_activation FROM gold GROUP BY ID)
WHERE first_activation IS NOT NULL GROUP BY ALL
