-- Per month: distributors that sell for the first time, again without a gap, again after a
-- gap, and those that sold in the month before only.
WITH active AS (
  SELECT DISTINCT id_distribuidor AS d, CAST(date_trunc('month', fechaVenta) AS DATE) AS m
  FROM current_sales WHERE id_distribuidor IS NOT NULL AND fechaVenta IS NOT NULL),
months AS (
  SELECT m FROM active
  UNION SELECT CAST(m + INTERVAL 1 MONTH AS DATE) FROM active WHERE m < (SELECT max(m) FROM active)),
state AS (
  SELECT months.m, x.d,
         bool_or(x.m = months.m) AS now,
         bool_or(x.m = months.m - INTERVAL 1 MONTH) AS previous,
         bool_or(x.m < months.m) AS earlier
  FROM months JOIN active x ON x.m <= months.m GROUP BY ALL)
SELECT strftime(m, '%Y-%m') AS sale_month,
       count(*) FILTER (WHERE now AND NOT earlier) AS new_distributors,
       count(*) FILTER (WHERE now AND previous) AS retained,
       count(*) FILTER (WHERE now AND earlier AND NOT previous) AS returned,
       count(*) FILTER (WHERE previous AND NOT now) AS lapsed
FROM state
GROUP BY m
HAVING count(*) FILTER (WHERE now OR previous) > 0
