-- Current sales per UTC sale month and normalised status (CR/LF removed, trimmed,
-- upper-cased), with sales and units.
WITH current_rows AS (
  SELECT *,
    CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S') END AS sale_time
  FROM ventas
  QUALIFY row_number() OVER (PARTITION BY id_venta ORDER BY batch_time DESC) = 1)
SELECT strftime(sale_time, '%Y-%m') AS sale_month,
       upper(trim(replace(replace(estatus, chr(13), ''), chr(10), ''))) AS status,
       count(*) AS sales,
       coalesce(sum(cantidad), 0) AS units
FROM current_rows
GROUP BY ALL
