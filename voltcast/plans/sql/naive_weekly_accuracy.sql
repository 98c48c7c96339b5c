-- Weekly accuracy of the seasonal-naive forecast over each gap-filled series' last 56 days.
WITH d AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y FROM daily_load),
span AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM d GROUP BY series_id),
cal AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds
  FROM span),
f AS (
  SELECT c.series_id, c.ds, d.y FROM cal c LEFT JOIN d ON c.series_id = d.series_id AND c.ds = d.ds),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn FROM f),
p AS (
  SELECT *,
    last_value(CASE WHEN y IS NOT NULL THEN rn END IGNORE NULLS) OVER wa AS pp,
    last_value(y IGNORE NULLS) OVER wa AS pv,
    first_value(CASE WHEN y IS NOT NULL THEN rn END IGNORE NULLS) OVER wf AS np_,
    first_value(y IGNORE NULLS) OVER wf AS nv
  FROM n
  WINDOW wa AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wf AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT series_id, ds,
    coalesce(y, CASE WHEN pp IS NOT NULL AND np_ IS NOT NULL
                     THEN pv + (nv - pv) * (rn - pp) / (np_ - pp) END,
             CASE WHEN np_ IS NULL THEN pv END) AS y
  FROM p),
t AS (
  SELECT series_id, ds, y,
         row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn,
         count(*) OVER (PARTITION BY series_id) AS n,
         lag(y, 364) OVER (PARTITION BY series_id ORDER BY ds) AS y_naive
  FROM filled),
test AS (
  SELECT series_id, ds, y, y_naive,
         min(ds) OVER (PARTITION BY series_id) AS lo, max(ds) OVER (PARTITION BY series_id) AS hi
  FROM t WHERE n >= 56 + 364 AND rn > n - 56),
pairs AS (
  SELECT *, CAST(date_trunc('week', ds) AS DATE) AS week_start FROM test
  WHERE y IS NOT NULL AND y_naive IS NOT NULL)
SELECT series_id, week_start,
       avg(100.0 * abs(y - y_naive) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       avg(abs(y - y_naive)) AS mae, count(*) AS n_days
FROM pairs WHERE week_start BETWEEN lo AND hi
GROUP BY series_id, week_start HAVING count(*) >= 5
