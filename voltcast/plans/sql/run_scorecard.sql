-- Accuracy of every forecast run (MAPE against |y| to 2 decimals, MAE to whole MW, matched
-- days) with the error of the weather outlook of its series' area and run date.
WITH latest AS (
  SELECT station, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max, fetched_at
  FROM station_weather
  QUALIFY row_number() OVER (PARTITION BY station, ds ORDER BY fetched_at DESC,
          CASE WHEN isnan(temp) THEN NULL ELSE temp END DESC NULLS LAST,
          CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END DESC NULLS LAST,
          CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END DESC NULLS LAST) = 1),
blend AS (
  SELECT s.area, l.ds, count(*) AS n_stations, sum(s.weight) AS w,
         sum(s.weight * l.temp) AS s_t, count(l.temp) AS n_t,
         sum(s.weight * l.temp_min) AS s_lo, count(l.temp_min) AS n_lo,
         sum(s.weight * l.temp_max) AS s_hi, count(l.temp_max) AS n_hi
  FROM latest l JOIN weather_stations s ON l.station = s.station
  GROUP BY s.area, l.ds),
sizes AS (SELECT area, count(*) AS n_area FROM weather_stations GROUP BY area),
observed AS (
  SELECT b.area, b.ds,
         CASE WHEN n_t = n_area THEN s_t / w END AS temp,
         CASE WHEN n_lo = n_area THEN s_lo / w END AS temp_min,
         CASE WHEN n_hi = n_area THEN s_hi / w END AS temp_max, n_stations
  FROM blend b JOIN sizes z ON b.area = z.area),
log AS (SELECT DISTINCT run_date, area, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
        FROM weather_outlook_log),
te AS (
  SELECT g.area, g.run_date, CAST(round_even(CAST(avg(CAST(abs(g.temp - o.temp) AS DECIMAL(18, 9))) AS DECIMAL(38, 13)), 1) AS DOUBLE) AS temp_mae, count(*) AS n_days
  FROM log g JOIN observed o ON g.area = o.area AND g.ds = o.ds
  WHERE g.ds > g.run_date AND g.temp IS NOT NULL AND o.temp IS NOT NULL
  GROUP BY g.area, g.run_date),
feed AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
current_feed AS (
  SELECT * FROM feed
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1),
actuals AS (
  SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y
  FROM current_feed WHERE y IS NOT NULL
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
  WHERE v.yhat IS NOT NULL AND a.y IS NOT NULL),
areas AS (
  SELECT series_id, area FROM load_readings
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY received_at DESC, ds DESC) = 1),
runs AS (
  SELECT series_id, model, run_date,
         avg(CASE WHEN y <> 0 THEN 100 * abs(y - yhat) / abs(y) END) AS mape,
         avg(abs(y - yhat)) AS mae, count(*) AS n_days
  FROM pairs GROUP BY series_id, model, run_date)
SELECT r.series_id, r.model, r.run_date, round_even(r.mape, 2) AS mape,
       round_even(r.mae, 0) AS mae, r.n_days, te.temp_mae
FROM runs r LEFT JOIN areas a ON r.series_id = a.series_id
            LEFT JOIN te ON a.area = te.area AND r.run_date = te.run_date
