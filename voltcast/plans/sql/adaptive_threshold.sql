-- Mean + 1.5 population deviations of the last 20 non-null scores per series and model;
-- null below 5 scores. Reruns count as separate scores.
WITH s AS (
  SELECT series_id, model, validation_date, run_date,
         CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape
  FROM score_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model
                               ORDER BY validation_date DESC, run_date DESC, mape DESC) AS rk
  FROM s WHERE mape IS NOT NULL)
SELECT series_id, model, count(*) AS n_ref, avg(mape) AS mean_mape,
       stddev_pop(mape) AS std_mape,
       CASE WHEN count(*) >= 5 THEN avg(mape) + 1.5 * stddev_pop(mape) END AS threshold
FROM r WHERE rk <= 20
GROUP BY series_id, model
