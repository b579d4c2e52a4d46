-- Sales per sale month and status as each month's last extract left them: for every close,
-- the latest row of each sale among the extracts up to it.
WITH closes AS (
  SELECT max(batch_time) AS close_time FROM ventas GROUP BY date_trunc('month', batch_time)),
known AS (
  SELECT c.close_time, v.*
  FROM closes c JOIN ventas v ON v.batch_time <= c.close_time
  QUALIFY row_number() OVER (PARTITION BY c.close_time, id_venta ORDER BY batch_time DESC) = 1)
SELECT strftime(close_time, '%Y-%m') AS close_month,
       strftime(CASE WHEN regexp_full_match(fechaVenta, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
                     THEN try_strptime(substr(fechaVenta, 1, 19), '%Y-%m-%d %H:%M:%S') END, '%Y-%m') AS sale_month,
       upper(trim(replace(replace(estatus, chr(13), ''), chr(10), ''))) AS status,
       count(*) AS sales,
       coalesce(sum(cantidad), 0) AS units
FROM known
GROUP BY ALL
