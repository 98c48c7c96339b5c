-- Per series and profile, the registered production version, or 'refit' for both profiles
-- when either lacks one.
WITH s AS (SELECT series_id FROM daily_load UNION SELECT series_id FROM load_readings),
wanted AS (SELECT s.series_id, m.model FROM s CROSS JOIN (VALUES ('7j'), ('30j')) m(model)),
prod AS (
  SELECT series_id, model, max(version) AS v FROM model_registry
  WHERE stage = 'Production' GROUP BY series_id, model),
j AS (
  SELECT w.series_id, w.model, p.v,
         count(p.v) OVER (PARTITION BY w.series_id) = 2 AS complete
  FROM wanted w LEFT JOIN prod p ON w.series_id = p.series_id AND w.model = p.model)
SELECT series_id, model, CASE WHEN complete THEN v END AS version,
       CASE WHEN complete THEN 'registry' ELSE 'refit' END AS origin
FROM j
