-- Every day per series, y and total_gwh interpolated linearly by row position.
WITH d AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         CASE WHEN isnan(total_gwh) THEN NULL ELSE total_gwh END AS total_gwh
  FROM daily_load),
span AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM d GROUP BY series_id),
cal AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM span),
f AS (
  SELECT c.series_id, c.ds, d.y, d.total_gwh, d.ds IS NULL AS added
  FROM cal c LEFT JOIN d ON c.series_id = d.series_id AND c.ds = d.ds),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn FROM f),
p AS (
  SELECT *,
    last_value(CASE WHEN y IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS y_pp,
    last_value(y IGNORE NULLS) OVER wa AS y_pv,
    first_value(CASE WHEN y IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS y_np,
    first_value(y IGNORE NULLS) OVER wf AS y_nv,
    last_value(CASE WHEN total_gwh IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS g_pp,
    last_value(total_gwh IGNORE NULLS) OVER wa AS g_pv,
    first_value(CASE WHEN total_gwh IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS g_np,
    first_value(total_gwh IGNORE NULLS) OVER wf AS g_nv
  FROM n
  WINDOW wa AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT series_id, ds,
  coalesce(y, CASE WHEN y_pp IS NOT NULL AND y_np IS NOT NULL
                   THEN y_pv + (y_nv - y_pv) * (rn - y_pp) / (y_np - y_pp) END,
           CASE WHEN y_np IS NULL THEN y_pv END) AS y,
  coalesce(total_gwh, CASE WHEN g_pp IS NOT NULL AND g_np IS NOT NULL
                           THEN g_pv + (g_nv - g_pv) * (rn - g_pp) / (g_np - g_pp) END,
           CASE WHEN g_np IS NULL THEN g_pv END) AS total_gwh,
  added OR y IS NULL AS filled
FROM p
