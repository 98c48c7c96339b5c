-- 80% interval of each forecast from the errors that were known before its run, by lead time.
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
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat
  FROM forecast_vintages),
e AS (
  SELECT v.*, v.ds - v.run_date AS lead, abs(a.y - v.yhat) AS error
  FROM v LEFT JOIN actuals a ON v.series_id = a.series_id AND v.ds = a.ds),
ranked AS (
  SELECT e.series_id, e.model, e.run_date, e.ds, p.error,
         row_number() OVER (PARTITION BY e.series_id, e.model, e.run_date, e.ds ORDER BY p.error) AS place,
         count(*) OVER (PARTITION BY e.series_id, e.model, e.run_date, e.ds) AS n
  FROM e JOIN e p ON e.series_id = p.series_id AND e.model = p.model AND e.lead = p.lead
                 AND p.run_date < e.run_date AND p.ds < e.run_date AND p.error IS NOT NULL),
w AS (
  SELECT series_id, model, run_date, ds, max(n) AS n, max(CASE WHEN place = ceil(4 * (n + 1) / 5) THEN error END) AS width
  FROM ranked GROUP BY series_id, model, run_date, ds)
SELECT e.series_id, e.model, e.run_date, e.ds, CAST(e.lead AS INT) AS lead, e.yhat, coalesce(w.n, 0) AS n_errors,
       e.yhat - w.width AS yhat_lower, e.yhat + w.width AS yhat_upper
FROM e LEFT JOIN w ON e.series_id = w.series_id AND e.model = w.model AND e.run_date = w.run_date AND e.ds = w.ds
