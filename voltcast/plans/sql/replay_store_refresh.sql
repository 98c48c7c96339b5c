-- Last write of each day by the twice-weekly refresh, from the days complete at every run.
WITH r AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(ds) AS DATE), DATE '2026-07-30', INTERVAL 1 DAY)) AS DATE) AS run FROM r),
-- 10:00 local time is 09:00 UTC until the clock change of 2026-03-29, then 08:00.
runs AS (
  SELECT run, epoch_us(run + CASE WHEN run < DATE '2026-03-29' THEN INTERVAL 9 HOUR ELSE INTERVAL 8 HOUR END) AS start
  FROM days WHERE dayofweek(run) IN (1, 4)),
then_latest AS (
  SELECT run, r.* FROM r JOIN runs ON epoch_us(r.received_at) < runs.start AND CAST(r.ds AS DATE) < run
  QUALIFY row_number() OVER (PARTITION BY run, series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1),
known AS (
  SELECT run, series_id, CAST(ds AS DATE) AS ds, avg(y) AS y
  FROM then_latest WHERE y IS NOT NULL
  GROUP BY run, series_id, CAST(ds AS DATE) HAVING count(y) >= 90),
stored AS (SELECT series_id, max(ds) AS last FROM daily_load GROUP BY series_id),
marks AS (
  SELECT s.series_id, runs.run, max(k.ds) AS newest
  FROM (SELECT DISTINCT series_id FROM r) s CROSS JOIN runs LEFT JOIN known k ON k.series_id = s.series_id AND k.run = runs.run
  GROUP BY s.series_id, runs.run),
before AS (
  SELECT m.series_id, m.run, greatest(s.last, max(m.newest) OVER (
           PARTITION BY m.series_id ORDER BY m.run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS last
  FROM marks m LEFT JOIN stored s ON s.series_id = m.series_id),
written AS (
  SELECT k.series_id, k.ds, max(k.run) AS stored_on, max_by(k.y, k.run) AS y_stored
  FROM known k JOIN before b ON b.series_id = k.series_id AND b.run = k.run AND (b.last IS NULL OR k.ds >= b.last)
  GROUP BY k.series_id, k.ds),
now_latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1),
actuals AS (
  SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y
  FROM now_latest WHERE y IS NOT NULL
  GROUP BY series_id, CAST(ds AS DATE) HAVING count(y) >= 90)
SELECT coalesce(w.series_id, a.series_id) AS series_id, coalesce(w.ds, a.ds) AS ds, w.stored_on, w.y_stored, a.y AS y_now
FROM written w FULL JOIN actuals a ON a.series_id = w.series_id AND a.ds = w.ds
WHERE w.stored_on IS NOT NULL OR a.ds < DATE '2026-07-30'
