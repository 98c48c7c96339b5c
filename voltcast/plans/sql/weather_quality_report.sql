-- Every quality issue per station and temperature column.
WITH latest AS (
  SELECT station, ds, CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max, fetched_at
  FROM station_weather
  QUALIFY row_number() OVER (PARTITION BY station, ds ORDER BY fetched_at DESC,
          CASE WHEN isnan(temp) THEN NULL ELSE temp END DESC NULLS LAST,
          CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END DESC NULLS LAST,
          CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END DESC NULLS LAST) = 1),
long AS (
  SELECT station, 'temp' AS column_name, temp AS value FROM latest
  UNION ALL SELECT station, 'temp_min', temp_min FROM latest
  UNION ALL SELECT station, 'temp_max', temp_max FROM latest),
stats AS (
  SELECT station, column_name, count(*) AS n_rows,
         CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS n_null,
         count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value,
         CAST(count(*) FILTER (WHERE value < -20 OR value > 45) AS BIGINT) AS n_out
  FROM long GROUP BY station, column_name)
SELECT *, list_filter([CASE WHEN n_distinct <= 3 THEN 'few_distinct' END,
                       CASE WHEN n_out > 0 THEN 'out_of_range' END,
                       CASE WHEN n_null > 0 THEN 'has_null' END], lambda x: x IS NOT NULL) AS issues,
       n_distinct > 3 AND n_out = 0 AND n_null = 0 AS ok
FROM stats
