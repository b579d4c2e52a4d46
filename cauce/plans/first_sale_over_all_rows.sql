-- Per distributor, over every staged sale row after the cutoff: least sale date and
-- distinct sales.
WITH parsed AS (
  SELECT id_venta, id_distribuidor,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(fechaVenta, 21, 1) AS BIGINT) * 100000) END AS fecha
  FROM ventas)
SELECT id_distribuidor, min(fecha) AS first_sale, count(DISTINCT id_venta) AS sales
FROM parsed
WHERE id_distribuidor IS NOT NULL AND fecha > TIMESTAMP '2024-01-01 00:00:00'
GROUP BY ALL
