-- A registered series is promoted only when both its profiles have a passing gate.
WITH s AS (
  SELECT series_id, model, validation_date, run_date,
         CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape
  FROM score_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model
                               ORDER BY validation_date DESC, run_date DESC, mape DESC) AS rk
  FROM s WHERE mape IS NOT NULL),
th AS (
  SELECT series_id, model, count(*) AS n_ref, avg(mape) AS mean_mape,
         stddev_pop(mape) AS std_mape,
         CASE WHEN count(*) >= 5 THEN avg(mape) + 1.5 * stddev_pop(mape) END AS threshold
  FROM r WHERE rk <= 20
  GROUP BY series_id, model),
reg AS (
  SELECT series_id, model, version, stage,
         CASE WHEN isnan(holdout_mape) THEN NULL ELSE holdout_mape END AS holdout_mape
  FROM model_registry),
cand AS (
  SELECT series_id, model, version, holdout_mape AS score FROM reg WHERE stage = 'None'
  QUALIFY row_number() OVER (PARTITION BY series_id, model ORDER BY version DESC) = 1),
g AS (
  SELECT c.series_id, c.model, c.version, c.score, th.threshold,
         coalesce(th.n_ref, 0) AS n_ref,
         CASE WHEN c.score IS NULL THEN 'missing_score'
              WHEN c.score > 5.0 THEN 'absolute'
              WHEN th.threshold IS NOT NULL AND c.score > th.threshold THEN 'adaptive'
              WHEN coalesce(th.n_ref, 0) < 5 THEN 'ok_short_history'
              ELSE 'ok' END AS reason
  FROM cand c LEFT JOIN th ON c.series_id = th.series_id AND c.model = th.model),
registered AS (SELECT DISTINCT series_id FROM model_registry),
n AS (
  SELECT series_id, count(*) FILTER (WHERE reason LIKE 'ok%') AS n_pass
  FROM g WHERE model IN ('7j', '30j') GROUP BY series_id)
SELECT r.series_id, coalesce(n.n_pass, 0) = 2 AS all_passed,
       CAST(2 - coalesce(n.n_pass, 0) AS INTEGER) AS n_failed,
       CASE WHEN coalesce(n.n_pass, 0) = 2 THEN 'promoted' ELSE 'rejected' END AS outcome
FROM registered r LEFT JOIN n ON r.series_id = n.series_id
