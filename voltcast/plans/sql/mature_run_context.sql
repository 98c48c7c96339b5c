-- Per series and model, the newest run at least 5 days old on 2026-07-30 (else the oldest),
-- laid out day by day over the 14 days before it and during it, beside the actuals.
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
runs AS (
  SELECT series_id, model,
         coalesce(max(run_date) FILTER (WHERE run_date <= DATE '2026-07-25'), min(run_date))
           AS run_date
  FROM v GROUP BY series_id, model),
span AS (
  SELECT v.series_id, v.model, v.run_date, min(v.ds) AS first_day, max(v.ds) AS last_day
  FROM v JOIN runs r ON v.series_id = r.series_id AND v.model = r.model
                     AND v.run_date = r.run_date
  GROUP BY v.series_id, v.model, v.run_date),
days AS (
  SELECT series_id, model, run_date, 'before' AS phase,
         CAST(unnest(generate_series(first_day - 14, first_day, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM span
  UNION ALL
  SELECT series_id, model, run_date, 'during' AS phase,
         CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM span)
SELECT d.series_id, d.model, d.run_date, d.phase, d.ds, a.y,
       CASE WHEN d.phase = 'during' THEN v.yhat END AS yhat,
       CASE WHEN d.phase = 'during' THEN v.yhat_lower END AS yhat_lower,
       CASE WHEN d.phase = 'during' THEN v.yhat_upper END AS yhat_upper
FROM days d
LEFT JOIN v ON d.series_id = v.series_id AND d.model = v.model AND d.run_date = v.run_date
           AND d.ds = v.ds AND d.phase = 'during'
LEFT JOIN actuals a ON d.series_id = a.series_id AND d.ds = a.ds
