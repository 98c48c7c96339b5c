-- The 3 registered versions with the lowest holdout MAPE per series and model, ties by
-- lower version.
WITH r AS (
  SELECT series_id, model, version, stage,
         CASE WHEN isnan(holdout_mape) THEN NULL ELSE holdout_mape END AS holdout_mape
  FROM model_registry),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, model
                               ORDER BY holdout_mape, version) AS rk
  FROM r WHERE holdout_mape IS NOT NULL)
SELECT series_id, model, CAST(rk AS INTEGER) AS rank, version, holdout_mape, stage
FROM ranked WHERE rk <= 3
