-- Contents of the dated forecast files and of the latest file per model.
WITH v AS (
  SELECT series_id, regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model,
         CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE) AS run_date, ds,
         CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat,
         CASE WHEN isnan(yhat_lower) THEN NULL ELSE yhat_lower END AS lo,
         CASE WHEN isnan(yhat_upper) THEN NULL ELSE yhat_upper END AS hi
  FROM forecast_vintages),
newest AS (SELECT series_id, model, max(run_date) AS run_date FROM v GROUP BY series_id, model),
f AS (
  SELECT 'forecast_' || model || '_' || run_date || '.csv' AS file_name, * FROM v
  UNION ALL
  SELECT 'forecast_' || model || '_latest.csv', v.* REPLACE (NULL AS run_date)
  FROM v SEMI JOIN newest n ON n.series_id = v.series_id AND n.model = v.model AND n.run_date = v.run_date)
SELECT file_name, model, run_date, count(*) AS n_rows, count(DISTINCT series_id) AS n_series, min(ds) AS first_day,
       max(ds) AS last_day, count(*) FILTER (yhat IS NULL OR lo IS NULL OR hi IS NULL) AS n_null, sum(yhat) AS yhat_sum
FROM f GROUP BY file_name, model, run_date
