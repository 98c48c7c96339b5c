-- Observed weather before 2026-06-05, the then-current outlook from it on.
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
log AS (SELECT DISTINCT * FROM weather_outlook_log),
chosen AS (
  SELECT area, max(run_date) AS run_date FROM log WHERE run_date <= DATE '2026-06-05' GROUP BY area),
v AS (
  SELECT l.area, l.ds,
         CASE WHEN isnan(l.temp) THEN NULL ELSE l.temp END AS v_t,
         CASE WHEN isnan(l.temp_min) THEN NULL ELSE l.temp_min END AS v_lo,
         CASE WHEN isnan(l.temp_max) THEN NULL ELSE l.temp_max END AS v_hi
  FROM log l JOIN chosen c ON l.area = c.area AND l.run_date = c.run_date
  WHERE l.ds >= DATE '2026-06-05')
SELECT o.area, o.ds,
  CASE WHEN o.ds >= DATE '2026-06-05' THEN coalesce(v_t, temp) ELSE temp END AS temp,
  CASE WHEN o.ds >= DATE '2026-06-05' THEN coalesce(v_lo, temp_min) ELSE temp_min END AS temp_min,
  CASE WHEN o.ds >= DATE '2026-06-05' THEN coalesce(v_hi, temp_max) ELSE temp_max END AS temp_max,
  CASE WHEN o.ds >= DATE '2026-06-05' AND (v_t IS NOT NULL OR v_lo IS NOT NULL OR v_hi IS NOT NULL)
       THEN 'vintage' ELSE 'observed' END AS source
FROM observed o LEFT JOIN v ON o.area = v.area AND o.ds = v.ds
