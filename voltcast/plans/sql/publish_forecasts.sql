-- What publishing on 2026-07-30 makes visible: per series and model, the newest run on or
-- before that day, from that day on, its first 7 (7j) or 30 (30j) days.
WITH v AS (
  SELECT series_id, regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS run_date, ds,
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
         CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS yhat_lower,
         CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS yhat_upper,
         source_file
  FROM forecast_vintages),
runs AS (
  SELECT series_id, model, max(run_date) AS run_date FROM v
  WHERE run_date <= DATE '2026-07-30' GROUP BY series_id, model),
ranked AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.series_id, v.model ORDER BY v.ds) AS rn
  FROM v JOIN runs r ON v.series_id = r.series_id AND v.model = r.model
                    AND v.run_date = r.run_date
  WHERE v.ds >= DATE '2026-07-30')
SELECT series_id, model, run_date, ds, yhat, yhat_lower, yhat_upper FROM ranked
WHERE rn <= CASE model WHEN '7j' THEN 7 WHEN '30j' THEN 30 END
