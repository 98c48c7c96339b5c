-- Each run's first day shifted by the error the newest earlier run (whose file holds the
-- day before) made on that day; other days, and runs without such an error, unchanged.
WITH r AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1),
actuals AS (
  SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y
  FROM latest WHERE y IS NOT NULL
  GROUP BY series_id, CAST(ds AS DATE) HAVING count(y) >= 90),
v AS (
  SELECT series_id, regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS run_date, ds,
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
         CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
         CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper,
         source_file
  FROM forecast_vintages),
vf AS (SELECT *, min(ds) OVER (PARTITION BY series_id, source_file) AS first_day FROM v),
runs AS (
  SELECT DISTINCT series_id, model, run_date, first_day, CAST(first_day - 1 AS DATE) AS prev_day
  FROM vf),
prev AS (
  SELECT r.series_id, r.model, r.run_date, r.prev_day, e.yhat AS yhat_prev
  FROM runs r JOIN vf e ON e.series_id = r.series_id AND e.model = r.model
                       AND e.ds = r.prev_day AND e.run_date < r.run_date
  QUALIFY row_number() OVER (PARTITION BY r.series_id, r.model, r.run_date
                             ORDER BY e.run_date DESC) = 1),
err AS (
  SELECT p.series_id, p.model, p.run_date, a.y - p.yhat_prev AS e
  FROM prev p JOIN actuals a ON a.series_id = p.series_id AND a.ds = p.prev_day
  WHERE a.y - p.yhat_prev IS NOT NULL)
SELECT f.series_id, f.model, f.run_date, f.ds, f.yhat,
       CASE WHEN f.ds = f.first_day AND err.e IS NOT NULL THEN f.yhat + 1.0 * err.e
            ELSE f.yhat END AS yhat_anchored,
       coalesce(f.ds = f.first_day AND err.e IS NOT NULL, false) AS anchored
FROM vf f LEFT JOIN err ON f.series_id = err.series_id AND f.model = err.model
                       AND f.run_date = err.run_date
