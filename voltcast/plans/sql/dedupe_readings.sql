-- One current reading per series and interval: latest arrival, then larger y (null last).
WITH r AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY series_id, ds
                            ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) AS rn,
         count(*) OVER (PARTITION BY series_id, ds) AS n_versions
  FROM r)
SELECT series_id, ds, area, y, received_at, n_versions FROM ranked WHERE rn = 1
