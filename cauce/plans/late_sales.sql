-- Sales whose first extract came at least a day after the first extract at or after
-- their creation time (created_at parsed from the sale's first staged row, even when NULL).
WITH firsts AS (
  SELECT id_venta, min(batch_time) AS first_batch_time,
         arg_min_null(created_at, batch_time) AS created_text
  FROM ventas GROUP BY id_venta),
parsed AS (
  SELECT id_venta, first_batch_time,
    CASE WHEN regexp_full_match(created_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]')
         THEN try_strptime(substr(created_text, 1, 19), '%Y-%m-%d %H:%M:%S')
              + to_microseconds(CAST(substr(created_text, 21, 1) AS BIGINT) * 100000) END AS created_at
  FROM firsts),
batches AS (SELECT DISTINCT batch_time FROM ventas),
expected AS (
  SELECT p.*, (SELECT min(b.batch_time) FROM batches b
               WHERE b.batch_time >= p.created_at AT TIME ZONE 'UTC') AS expected_batch_time
  FROM parsed p WHERE p.created_at IS NOT NULL)
SELECT id_venta, created_at, expected_batch_time, first_batch_time,
       CAST(floor(epoch(first_batch_time - expected_batch_time) / 86400) AS INTEGER) AS days_late
FROM expected
WHERE expected_batch_time IS NOT NULL
  AND floor(epoch(first_batch_time - expected_batch_time) / 86400) >= 1
