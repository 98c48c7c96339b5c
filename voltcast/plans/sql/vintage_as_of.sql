-- Per Monday cutoff and area, the newest outlook run on or before it, from the cutoff on.
WITH log AS (SELECT DISTINCT * FROM weather_outlook_log),
cutoffs AS (
  SELECT CAST(unnest(generate_series(DATE '2026-05-04', DATE '2026-07-27', INTERVAL 7 DAY)) AS DATE) AS cutoff),
chosen AS (
  SELECT c.cutoff, r.area, max(r.run_date) AS run_date
  FROM (SELECT DISTINCT area, run_date FROM log) r JOIN cutoffs c ON r.run_date <= c.cutoff
  GROUP BY c.cutoff, r.area)
SELECT c.cutoff, l.area, l.run_date, l.ds,
       CASE WHEN isnan(l.temp) THEN NULL ELSE l.temp END AS temp,
       CASE WHEN isnan(l.temp_min) THEN NULL ELSE l.temp_min END AS temp_min,
       CASE WHEN isnan(l.temp_max) THEN NULL ELSE l.temp_max END AS temp_max, l.source
FROM chosen c JOIN log l ON l.area = c.area AND l.run_date = c.run_date
WHERE l.ds >= c.cutoff
