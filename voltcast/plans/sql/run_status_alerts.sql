-- Per series and validation run over distinct log rows: scores, alerts above 5.0, missing
-- scores, whether the run is OK and its worst score.
WITH d AS (
  SELECT DISTINCT validation_date, run_date, series_id, model,
         CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape,
         CASE WHEN isnan(mae) THEN NULL ELSE mae END AS mae, n_days, alert
  FROM score_log)
SELECT series_id, validation_date, count(*) AS n_scores,
       count(*) FILTER (WHERE mape > 5.0) AS n_alerts,
       count(*) FILTER (WHERE mape IS NULL) AS n_missing,
       count(*) FILTER (WHERE mape > 5.0) = 0 AS run_ok,
       max(mape) AS worst_mape
FROM d GROUP BY series_id, validation_date
