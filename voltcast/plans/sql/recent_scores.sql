-- The last 20 non-null scores per series and model, newest validation first, then newest run.
WITH s AS (
  SELECT series_id, model, validation_date, run_date,
         CASE WHEN isnan(mape) THEN NULL ELSE mape END AS mape
  FROM score_log),
r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model
                               ORDER BY validation_date DESC, run_date DESC, mape DESC) AS rk
  FROM s WHERE mape IS NOT NULL)
SELECT series_id, model, CAST(rk AS INTEGER) AS rank, validation_date, run_date, mape
FROM r WHERE rk <= 20
