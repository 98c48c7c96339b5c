-- The 30-day outlook of the latest payload run per area: 16 days of blended station
-- forecasts, then climatology by day of year (or the last forecast row repeated where the
-- area has no climatology); areas with a failed station payload are left out.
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
clim_sizes AS (SELECT area, count(*) AS n_area FROM weather_stations GROUP BY area),
clim_b AS (
  SELECT s.area, m.doy, sum(s.weight) AS w,
         sum(s.weight * m.temp) AS s_t, count(m.temp) AS n_t,
         sum(s.weight * m.temp_min) AS s_lo, count(m.temp_min) AS n_lo,
         sum(s.weight * m.temp_max) AS s_hi, count(m.temp_max) AS n_hi
  FROM smooth m JOIN weather_stations s ON m.station = s.station
  GROUP BY s.area, m.doy),
clim AS (
  SELECT b.area, b.doy,
         CASE WHEN n_t = n_area THEN s_t / w END AS temp,
         CASE WHEN n_lo = n_area THEN s_lo / w END AS temp_min,
         CASE WHEN n_hi = n_area THEN s_hi / w END AS temp_max
  FROM clim_b b JOIN clim_sizes z ON b.area = z.area
  WHERE b.area IN (SELECT area FROM complete_areas)),
rd AS (SELECT max(run_date) AS run_date FROM weather_payloads),
payloads AS (
  SELECT w.station, w.body, w.run_date FROM weather_payloads w JOIN rd ON w.run_date = rd.run_date),
failed AS (
  SELECT DISTINCT s.area FROM payloads p JOIN weather_stations s ON p.station = s.station
  WHERE json_extract(p.body, '$.daily') IS NULL),
arrays AS (
  SELECT station, run_date,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS m,
         CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS lo,
         CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS hi
  FROM payloads WHERE json_extract(body, '$.daily') IS NOT NULL),
idx AS (SELECT *, unnest(generate_series(1, len(t))) AS k FROM arrays),
station_fc AS (
  SELECT station, CAST(t[k] AS DATE) AS ds, m[k] AS temp, lo[k] AS temp_min, hi[k] AS temp_max
  FROM idx, rd WHERE CAST(t[k] AS DATE) BETWEEN rd.run_date AND CAST(rd.run_date + 15 AS DATE)),
fc_sizes AS (SELECT area, count(*) AS n_area FROM weather_stations GROUP BY area),
fc_b AS (
  SELECT s.area, f.ds, sum(s.weight) AS w,
         sum(s.weight * f.temp) AS s_t, count(f.temp) AS n_t,
         sum(s.weight * f.temp_min) AS s_lo, count(f.temp_min) AS n_lo,
         sum(s.weight * f.temp_max) AS s_hi, count(f.temp_max) AS n_hi
  FROM station_fc f JOIN weather_stations s ON f.station = s.station
  GROUP BY s.area, f.ds),
fc AS (
  SELECT b.area, b.ds,
         CASE WHEN n_t = n_area THEN s_t / w END AS temp,
         CASE WHEN n_lo = n_area THEN s_lo / w END AS temp_min,
         CASE WHEN n_hi = n_area THEN s_hi / w END AS temp_max
  FROM fc_b b JOIN fc_sizes z ON b.area = z.area
  WHERE b.area NOT IN (SELECT area FROM failed)),
last_row AS (
  SELECT * FROM fc QUALIFY row_number() OVER (PARTITION BY area ORDER BY ds DESC) = 1),
tail AS (
  SELECT area, CAST(unnest(generate_series(ds + 1, ds + 14, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM last_row),
clim_areas AS (SELECT DISTINCT area FROM clim)
SELECT rd.run_date, fc.area, fc.ds, fc.temp, fc.temp_min, fc.temp_max, 'forecast' AS source
FROM fc, rd
UNION ALL
SELECT rd.run_date, t.area, t.ds,
       CASE WHEN ca.area IS NOT NULL THEN c.temp ELSE l.temp END,
       CASE WHEN ca.area IS NOT NULL THEN c.temp_min ELSE l.temp_min END,
       CASE WHEN ca.area IS NOT NULL THEN c.temp_max ELSE l.temp_max END,
       CASE WHEN ca.area IS NOT NULL THEN 'climatology' ELSE 'ffill' END
FROM tail t CROSS JOIN rd
LEFT JOIN clim_areas ca ON t.area = ca.area
LEFT JOIN clim c ON t.area = c.area AND c.doy = dayofyear(t.ds)
LEFT JOIN last_row l ON t.area = l.area
