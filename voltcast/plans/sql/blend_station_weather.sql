-- Weighted daily weather per area; null unless every station of the area reports.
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
  FROM blend b JOIN sizes z ON b.area = z.area)
SELECT area, ds, temp, temp_min, temp_max, n_stations FROM observed
