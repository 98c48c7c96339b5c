-- Mean weekly MAPE and MAE per series and model over its counted weeks, or status
-- 'no_weeks' for a forecast series and model without any.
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
published AS (
  SELECT series_id, model, ds, yhat
  FROM v WHERE run_date <= ds
  QUALIFY row_number() OVER (PARTITION BY series_id, model, ds ORDER BY run_date DESC) = 1),
wp AS (
  SELECT p.series_id, p.model, p.ds, a.y, p.yhat
  FROM published p JOIN actuals a ON p.series_id = a.series_id AND p.ds = a.ds
  WHERE p.yhat IS NOT NULL AND a.y IS NOT NULL),
weekly AS (
  SELECT series_id, model, CAST(date_trunc('week', ds) AS DATE) AS week_start,
         avg(100 * abs(y - yhat) / greatest(abs(y), 2.220446049250313e-16)) AS mape, avg(abs(y - yhat)) AS mae, count(*) AS n_days
  FROM wp
  WHERE CAST(date_trunc('week', ds) AS DATE) BETWEEN DATE '2026-05-04' AND DATE '2026-07-31'
  GROUP BY series_id, model, CAST(date_trunc('week', ds) AS DATE)
  HAVING count(*) >= 5),
keys AS (SELECT DISTINCT series_id, model FROM v),
s AS (SELECT series_id, model, avg(mape) AS mape, avg(mae) AS mae, count(*) AS n_weeks
      FROM weekly GROUP BY series_id, model)
SELECT k.series_id, k.model, s.mape, s.mae, coalesce(s.n_weeks, 0) AS n_weeks,
       CASE WHEN s.n_weeks > 0 THEN 'ok' ELSE 'no_weeks' END AS status
FROM keys k LEFT JOIN s ON k.series_id = s.series_id AND k.model = s.model
