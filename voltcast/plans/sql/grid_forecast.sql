-- Forecast and actual load per area and for all series, for each day of every run.
WITH v AS (
  SELECT series_id, regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS run_date,
         ds, CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat
  FROM forecast_vintages),
runs AS (SELECT DISTINCT model, run_date FROM v WHERE model IN ('7j', '30j')),
counted AS (
  SELECT r.model, r.run_date, v.ds, v.series_id, v.run_date AS given, v.yhat
  FROM runs r JOIN v ON v.model = r.model AND v.run_date <= r.run_date AND v.yhat IS NOT NULL
   AND v.ds >= r.run_date AND v.ds < r.run_date + CASE r.model WHEN '7j' THEN 7 ELSE 30 END
  QUALIFY row_number() OVER (PARTITION BY r.model, r.run_date, v.ds, v.series_id
                             ORDER BY v.run_date DESC, v.yhat DESC) = 1),
latest AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM load_readings
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
    ORDER BY received_at DESC, CASE WHEN isnan(y) THEN NULL ELSE y END DESC NULLS LAST) = 1),
daily AS (
  SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y FROM latest WHERE y IS NOT NULL
  GROUP BY series_id, CAST(ds AS DATE) HAVING count(y) >= 90),
areas AS (
  SELECT series_id, area FROM load_readings
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY received_at DESC, area) = 1),
both_levels AS (
  SELECT c.*, a.area FROM counted c JOIN areas a USING (series_id) WHERE a.area IS NOT NULL
  UNION ALL SELECT c.*, 'ALL' FROM counted c)
SELECT b.model, b.run_date, b.area, b.ds, count(*) AS n_series,
       count(*) FILTER (WHERE b.given < b.run_date) AS n_carried, sum(b.yhat) AS yhat,
       count(d.y) AS n_actual, sum(d.y) AS y_actual,
       sum(b.yhat) FILTER (WHERE d.y IS NOT NULL) AS yhat_actual
FROM both_levels b LEFT JOIN daily d ON d.series_id = b.series_id AND d.ds = b.ds
GROUP BY b.model, b.run_date, b.area, b.ds
