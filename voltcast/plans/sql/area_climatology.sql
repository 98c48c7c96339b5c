-- Smoothed (15-row centred mean) day-of-year climatology, blended per area.
WITH latest AS (
  SELECT station, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max, fetched_at
  FROM station_weather
  QUALIFY row_number() OVER (PARTITION BY station, ds ORDER BY fetched_at DESC,
          CASE WHEN isnan(temp) THEN NULL ELSE temp END DESC NULLS LAST,
          CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END DESC NULLS LAST,
          CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END DESC NULLS LAST) = 1),
doy AS (
  SELECT station, CAST(dayofyear(ds) AS INTEGER) AS doy, avg(temp) AS temp,
         avg(temp_min) AS temp_min, avg(temp_max) AS temp_max
  FROM latest GROUP BY station, dayofyear(ds)),
smooth AS (
  SELECT station, doy,
         avg(temp) OVER w AS temp, avg(temp_min) OVER w AS temp_min, avg(temp_max) OVER w AS temp_max
  FROM doy WINDOW w AS (PARTITION BY station ORDER BY doy ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)),
complete_areas AS (
  SELECT s.area FROM weather_stations s
  LEFT JOIN (SELECT DISTINCT station FROM doy) h ON s.station = h.station
  GROUP BY s.area HAVING count(h.station) = count(*)),
sizes AS (SELECT area, count(*) AS n_area FROM weather_stations GROUP BY area),
b AS (
  SELECT s.area, m.doy, sum(s.weight) AS w,
         sum(s.weight * m.temp) AS s_t, count(m.temp) AS n_t,
         sum(s.weight * m.temp_min) AS s_lo, count(m.temp_min) AS n_lo,
         sum(s.weight * m.temp_max) AS s_hi, count(m.temp_max) AS n_hi
  FROM smooth m JOIN weather_stations s ON m.station = s.station
  GROUP BY s.area, m.doy)
SELECT b.area, b.doy,
       CASE WHEN n_t = n_area THEN s_t / w END AS temp,
       CASE WHEN n_lo = n_area THEN s_lo / w END AS temp_min,
       CASE WHEN n_hi = n_area THEN s_hi / w END AS temp_max
FROM b JOIN sizes z ON b.area = z.area
WHERE b.area IN (SELECT area FROM complete_areas)
