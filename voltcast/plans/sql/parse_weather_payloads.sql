-- One row per station, run and forecast day: daily.time zipped by position with the mean,
-- minimum and maximum temperature arrays; payloads without a daily object give no rows.
WITH p AS (
  SELECT station, run_date,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS m,
         CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS lo,
         CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS hi
  FROM weather_payloads
  WHERE json_extract(body, '$.daily') IS NOT NULL),
i AS (SELECT *, unnest(generate_series(1, len(t))) AS k FROM p)
SELECT station, run_date, CAST(t[k] AS DATE) AS ds, m[k] AS temp, lo[k] AS temp_min,
       hi[k] AS temp_max
FROM i
