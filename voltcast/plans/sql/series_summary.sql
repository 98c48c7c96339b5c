-- Span, level, extremes, null targets and missing days per stored series.
WITH d AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM daily_load)
SELECT series_id, count(*) AS n_days, min(ds) AS first_day, max(ds) AS last_day,
       avg(y) AS mean_y, min(y) AS min_y, max(y) AS max_y,
       CAST(count(*) FILTER (WHERE y IS NULL) AS BIGINT) AS n_null_y,
       CAST(datediff('day', min(ds), max(ds)) + 1 - count(DISTINCT ds) AS BIGINT) AS n_missing_days
FROM d GROUP BY series_id
