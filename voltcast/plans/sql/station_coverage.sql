-- Whether each station's history spans 2023-01-01 to 2026-07-31.
WITH span AS (
  SELECT station, min(ds) AS first_day, max(ds) AS last_day,
         count(DISTINCT CASE WHEN ds BETWEEN DATE '2023-01-01' AND DATE '2026-07-31' THEN ds END) AS n_days
  FROM station_weather GROUP BY station)
SELECT s.station, s.area, first_day, last_day, CAST(coalesce(n_days, 0) AS BIGINT) AS n_days,
       coalesce(first_day <= DATE '2023-01-01' AND last_day >= DATE '2026-07-31', false) AS covered
FROM weather_stations s LEFT JOIN span p ON s.station = p.station
