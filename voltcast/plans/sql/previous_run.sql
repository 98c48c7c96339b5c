-- Per series and model, the newest forecast run strictly before 2026-07-30, with its span.
WITH v AS (
  SELECT series_id,
         regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE)
           AS run_date, ds
  FROM forecast_vintages),
prev AS (
  SELECT series_id, model, max(run_date) AS run_date
  FROM v WHERE run_date < DATE '2026-07-30' GROUP BY series_id, model)
SELECT v.series_id, v.model, v.run_date, min(v.ds) AS first_day, max(v.ds) AS last_day,
       count(*) AS n_rows
FROM v JOIN prev ON v.series_id = prev.series_id AND v.model = prev.model
                AND v.run_date = prev.run_date
GROUP BY v.series_id, v.model, v.run_date
