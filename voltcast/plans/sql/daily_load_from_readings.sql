-- Complete local days of the de-duplicated meter feed.
WITH r AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1)
SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y, sum(y) * 0.25 / 1000 AS total_gwh,
       count(y) AS n_readings
FROM latest WHERE y IS NOT NULL
GROUP BY series_id, CAST(ds AS DATE)
HAVING count(y) >= 90
