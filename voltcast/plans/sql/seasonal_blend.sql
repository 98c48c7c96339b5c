-- Area blends with stored weights in October to April and equal weights otherwise.
WITH latest AS (
  SELECT station, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max, fetched_at
  FROM station_weather
  QUALIFY row_number() OVER (PARTITION BY station, ds ORDER BY fetched_at DESC,
          CASE WHEN isnan(temp) THEN NULL ELSE temp END DESC NULLS LAST,
          CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END DESC NULLS LAST,
          CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END DESC NULLS LAST) = 1),
sw AS (
  SELECT l.*, s.area,
         CASE WHEN month(l.ds) BETWEEN 5 AND 9 THEN 1.0 ELSE s.weight END AS wt,
         CASE WHEN month(l.ds) BETWEEN 5 AND 9 THEN 'summer' ELSE 'winter' END AS season
  FROM latest l JOIN weather_stations s ON l.station = s.station),
b AS (
  SELECT area, ds, season, sum(wt) AS w,
         sum(wt * temp) AS s_t, count(temp) AS n_t, sum(wt * temp_min) AS s_lo, count(temp_min) AS n_lo,
         sum(wt * temp_max) AS s_hi, count(temp_max) AS n_hi
  FROM sw GROUP BY area, ds, season),
sizes AS (SELECT area, count(*) AS n_area FROM weather_stations GROUP BY area)
SELECT b.area, ds, season,
       CASE WHEN n_t = n_area THEN s_t / w END AS temp,
       CASE WHEN n_lo = n_area THEN s_lo / w END AS temp_min,
       CASE WHEN n_hi = n_area THEN s_hi / w END AS temp_max
FROM b JOIN sizes z ON b.area = z.area
