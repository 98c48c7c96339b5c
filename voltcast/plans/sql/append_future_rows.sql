-- History before 2026-03-02 with its weather, then the days of the latest outlook run on or
-- before that date for each series' area, with null load; history wins on shared days.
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
d AS (
  SELECT series_id, area, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM daily_load),
j AS (
  SELECT d.series_id, d.area, d.ds, d.y, o.temp, o.temp_min, o.temp_max
  FROM d LEFT JOIN observed o ON d.area = o.area AND d.ds = o.ds),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn FROM j),
p AS (
  SELECT *,
    last_value(CASE WHEN temp IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS t_pp,
    last_value(temp IGNORE NULLS) OVER wa AS t_pv,
    first_value(CASE WHEN temp IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS t_np,
    first_value(temp IGNORE NULLS) OVER wf AS t_nv,
    last_value(CASE WHEN temp_min IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS lo_pp,
    last_value(temp_min IGNORE NULLS) OVER wa AS lo_pv,
    first_value(CASE WHEN temp_min IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS lo_np,
    first_value(temp_min IGNORE NULLS) OVER wf AS lo_nv,
    last_value(CASE WHEN temp_max IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS hi_pp,
    last_value(temp_max IGNORE NULLS) OVER wa AS hi_pv,
    first_value(CASE WHEN temp_max IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS hi_np,
    first_value(temp_max IGNORE NULLS) OVER wf AS hi_nv
  FROM n
  WINDOW wa AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (
  SELECT series_id, area, ds, y, rn, temp, temp_min, temp_max,
    coalesce(temp, CASE WHEN t_pp IS NOT NULL AND t_np IS NOT NULL
                        THEN t_pv + (t_nv - t_pv) * (rn - t_pp) / (t_np - t_pp) END,
             CASE WHEN t_np IS NULL THEN t_pv END) AS f_temp,
    coalesce(temp_min, CASE WHEN lo_pp IS NOT NULL AND lo_np IS NOT NULL
                        THEN lo_pv + (lo_nv - lo_pv) * (rn - lo_pp) / (lo_np - lo_pp) END,
             CASE WHEN lo_np IS NULL THEN lo_pv END) AS f_temp_min,
    coalesce(temp_max, CASE WHEN hi_pp IS NOT NULL AND hi_np IS NOT NULL
                        THEN hi_pv + (hi_nv - hi_pv) * (rn - hi_pp) / (hi_np - hi_pp) END,
             CASE WHEN hi_np IS NULL THEN hi_pv END) AS f_temp_max
  FROM p),
cov AS (
  SELECT series_id, area, ds, y, rn, f_temp AS temp, f_temp_min AS temp_min,
         f_temp_max AS temp_max,
         (temp IS NULL AND f_temp IS NOT NULL) OR (temp_min IS NULL AND f_temp_min IS NOT NULL)
           OR (temp_max IS NULL AND f_temp_max IS NOT NULL) AS weather_filled
  FROM f),
hist AS (
  SELECT series_id, area, ds, y, temp, temp_min, temp_max FROM cov
  WHERE ds < DATE '2026-03-02'),
outlook AS (
  SELECT DISTINCT run_date, area, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max
  FROM weather_outlook_log),
run AS (SELECT max(run_date) AS run_date FROM outlook WHERE run_date <= DATE '2026-03-02'),
series AS (SELECT DISTINCT series_id, area FROM hist),
fut AS (
  SELECT s.series_id, s.area, o.ds, CAST(NULL AS DOUBLE) AS y, o.temp, o.temp_min, o.temp_max
  FROM series s JOIN outlook o ON s.area = o.area JOIN run ON o.run_date = run.run_date
  WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.series_id = s.series_id AND h.ds = o.ds)),
frame AS (
  SELECT series_id, area, ds, y, temp, temp_min, temp_max, false AS is_future FROM hist
  UNION ALL
  SELECT series_id, area, ds, y, temp, temp_min, temp_max, true AS is_future FROM fut)
SELECT series_id, ds, y, temp, temp_min, temp_max, is_future FROM frame
