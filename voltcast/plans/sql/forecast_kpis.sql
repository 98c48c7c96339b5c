-- Headline figures per series for the newest 7j and 30j runs on or before 2026-07-30: next
-- day's forecast and interval, the 7-day peak and its day, the 30-day mean, the outlook
-- temperature of the next day, and the mean of the last 10 scores of each profile.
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
rows AS (
  SELECT v.* FROM v JOIN runs r ON v.series_id = r.series_id AND v.model = r.model
                              AND v.run_date = r.run_date),
r7 AS (
  SELECT *, min(ds) OVER (PARTITION BY series_id) AS next_day FROM rows WHERE model = '7j'),
k7 AS (
  SELECT series_id, next_day,
         max(yhat) FILTER (WHERE ds = next_day) AS yhat,
         max(yhat_lower) FILTER (WHERE ds = next_day) AS yhat_lower,
         max(yhat_upper) FILTER (WHERE ds = next_day) AS yhat_upper,
         max(yhat) FILTER (WHERE ds < next_day + 7) AS peak_yhat
  FROM r7 GROUP BY series_id, next_day),
peak AS (
  SELECT r7.series_id, min(r7.ds) AS peak_day
  FROM r7 JOIN k7 ON r7.series_id = k7.series_id
  WHERE r7.ds < r7.next_day + 7 AND r7.yhat = k7.peak_yhat GROUP BY r7.series_id),
m30 AS (SELECT series_id, avg(yhat) AS mean_30 FROM rows WHERE model = '30j' GROUP BY series_id),
areas AS (
  SELECT series_id, area FROM load_readings
  QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY received_at DESC, ds DESC) = 1),
outlook AS (
  SELECT run_date, area, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp
  FROM weather_outlook_log WHERE run_date <= DATE '2026-07-30'),
newest AS (SELECT area, max(run_date) AS run_date FROM outlook GROUP BY area),
temps AS (
  SELECT o.area, o.ds, max(o.temp) AS next_temp
  FROM outlook o JOIN newest n ON o.area = n.area AND o.run_date = n.run_date
  GROUP BY o.area, o.ds),
scores AS (
  SELECT series_id, model, CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape,
         validation_date, run_date
  FROM score_log),
recent AS (
  SELECT series_id, model, avg(mape) AS mape_mean FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, model
                                 ORDER BY validation_date DESC, run_date DESC, mape DESC) AS rk
    FROM scores WHERE mape IS NOT NULL) WHERE rk <= 10
  GROUP BY series_id, model)
SELECT k.series_id, k.next_day, k.yhat, k.yhat_lower, k.yhat_upper, k.peak_yhat, p.peak_day,
       m.mean_30, t.next_temp, s7.mape_mean AS mape_7j, s30.mape_mean AS mape_30j
FROM k7 k
LEFT JOIN peak p ON k.series_id = p.series_id
LEFT JOIN m30 m ON k.series_id = m.series_id
LEFT JOIN areas a ON k.series_id = a.series_id
LEFT JOIN temps t ON a.area = t.area AND k.next_day = t.ds
LEFT JOIN recent s7 ON k.series_id = s7.series_id AND s7.model = '7j'
LEFT JOIN recent s30 ON k.series_id = s30.series_id AND s30.model = '30j'
