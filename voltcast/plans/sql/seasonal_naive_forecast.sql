-- Last 30 rows of each series predicted by the value 364 rows earlier.
WITH d AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM daily_load),
n AS (
  SELECT series_id, ds, y,
         row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n,
         lag(y, 364) OVER (PARTITION BY series_id ORDER BY ds) AS y_naive
  FROM d)
SELECT series_id, ds, y, y_naive FROM n WHERE n >= 30 + 364 AND rn > n - 30
