-- Per series: last actual day (feed, else stored history), first day of the latest 7j run on
-- or before 2026-08-01, the gap between them and whether the actuals are stale.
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
s AS (SELECT series_id FROM daily_load UNION SELECT series_id FROM load_readings),
feed AS (SELECT series_id, max(ds) AS d FROM actuals GROUP BY series_id),
stored AS (SELECT series_id, max(ds) AS d FROM daily_load GROUP BY series_id),
last AS (
  SELECT s.series_id, coalesce(feed.d, stored.d) AS last_actual
  FROM s LEFT JOIN feed ON s.series_id = feed.series_id
         LEFT JOIN stored ON s.series_id = stored.series_id),
run AS (
  SELECT series_id, max(run_date) AS run_date FROM v
  WHERE model = '7j' AND run_date <= DATE '2026-08-01' GROUP BY series_id),
first AS (
  SELECT v.series_id, min(v.ds) AS first_forecast
  FROM v JOIN run ON v.series_id = run.series_id AND v.run_date = run.run_date
  WHERE v.model = '7j' GROUP BY v.series_id)
SELECT l.series_id, l.last_actual, f.first_forecast,
       CAST(f.first_forecast - l.last_actual AS INTEGER) AS gap_days,
       coalesce(f.first_forecast - l.last_actual > 1, false) AS gap_flag,
       l.last_actual < DATE '2026-07-31' AS stale
FROM last l LEFT JOIN first f ON l.series_id = f.series_id
