-- Series (stored history or feed) and profiles with no forecast file for 2026-07-30.
WITH s AS (SELECT series_id FROM daily_load UNION SELECT series_id FROM load_readings),
wanted AS (SELECT s.series_id, m.model FROM s CROSS JOIN (VALUES ('7j'), ('30j')) m(model)),
done AS (
  SELECT DISTINCT series_id,
         regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 1) AS model
  FROM forecast_vintages
  WHERE CAST(regexp_extract(source_file, '^forecast_(.+)_(\d{4}-\d{2}-\d{2})\.csv$', 2) AS DATE)
        = DATE '2026-07-30')
SELECT w.series_id, w.model FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.series_id = w.series_id AND d.model = w.model)
