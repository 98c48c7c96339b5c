-- Absolute and percentage error of every forecast day with a complete actual day.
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
pairs AS (
  SELECT v.series_id, v.model, v.run_date, v.ds, a.y, v.yhat
  FROM v JOIN actuals a ON v.series_id = a.series_id AND v.ds = a.ds
  WHERE v.yhat IS NOT NULL AND a.y IS NOT NULL)
SELECT series_id, model, run_date, ds, y, yhat, abs(yhat - y) AS error_mw,
       CASE WHEN y = 0 THEN NULL ELSE 100 * abs(yhat - y) / y END AS error_pct
FROM pairs
