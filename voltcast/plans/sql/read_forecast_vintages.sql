-- Published forecast rows with model and run date from the file name, the first day of
-- the series' file and the lead in days.
WITH v AS (
  SELECT series_id, regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS run_date, ds,
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
         CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
         CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper,
         source_file
  FROM forecast_vintages)
SELECT series_id, model, run_date, ds,
       min(ds) OVER (PARTITION BY series_id, source_file) AS first_day,
       CAST(ds - run_date AS INTEGER) AS lead, yhat, yhat_lower, yhat_upper
FROM v
