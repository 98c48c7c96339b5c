-- The daily store brought up to 2026-08-01 (as_of 2026-08-02 minus one day). Readings of
-- all sources, one per interval (api over feed over report, then the larger value),
-- become complete days. A stored series behind takes those days from its last stored day
-- on; a series missing from the store is bootstrapped from all its days with gaps
-- interpolated; a stored series already up to date is unchanged.
WITH feed_rows AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
feed_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY series_id, ds
                            ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) AS rn,
         count(*) OVER (PARTITION BY series_id, ds) AS n_versions
  FROM feed_rows),
feed AS (
  SELECT series_id, ds, y FROM feed_ranked WHERE rn = 1),
f AS (
  SELECT file_name, regexp_extract(file_name, '^conso_(.+)_\d{6}\.xls$', 1) AS series_id,
         replace(replace(replace(replace(CAST(content AS VARCHAR), '\x0D\x0A', chr(10)),
                                 '\x0D', chr(10)), '\x0A', chr(10)), '\x09', chr(9)) AS txt
  FROM load_reports),
lines AS (
  SELECT file_name, series_id, unnest(string_split(txt, chr(10))) AS raw,
         unnest(generate_series(1, len(string_split(txt, chr(10))))) AS line_no
  FROM f),
stripped AS (
  SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s FROM lines),
marked AS (
  SELECT *, regexp_extract(s, '(\d{2}/\d{2}/\d{4})', 1) AS m FROM stripped),
dated AS (
  SELECT *,
         last_value(CASE WHEN m <> '' THEN {'d': CAST(try_strptime(m, '%d/%m/%Y') AS DATE)} END
                    IGNORE NULLS)
           OVER (PARTITION BY file_name ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cur
  FROM marked),
readings AS (
  SELECT file_name, CAST(line_no AS BIGINT) AS line_no, series_id, cur.d AS day,
         string_split(s, chr(9)) AS fields
  FROM dated
  WHERE s <> '' AND m = '' AND NOT starts_with(s, 'Heures')
    AND regexp_full_match(string_split(s, chr(9))[1], '\d{2}:\d{2}')),
report AS (
  SELECT file_name, line_no, series_id,
         CAST(day AS TIMESTAMP) + to_hours(CAST(substr(fields[1], 1, 2) AS INTEGER))
           + to_minutes(CAST(substr(fields[1], 4, 2) AS INTEGER)) AS ds,
         CASE WHEN isnan(TRY_CAST(fields[4] AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(fields[4] AS DOUBLE) END AS y
  FROM readings WHERE day IS NOT NULL),
valid AS (SELECT payload_id, series_id, body FROM load_payloads WHERE json_valid(body)),
blocks AS (
  SELECT payload_id, series_id,
         unnest(CAST(json_extract(body, '$.short_term') AS JSON[])) AS blk
  FROM valid WHERE json_extract(body, '$.short_term') IS NOT NULL),
realised AS (
  SELECT payload_id, series_id, CAST(json_extract(blk, '$.values') AS JSON[]) AS vals
  FROM blocks WHERE json_extract_string(blk, '$.type') = 'REALISED'),
elems AS (
  SELECT payload_id, series_id, vals, unnest(generate_series(1, len(vals))) AS k
  FROM realised WHERE vals IS NOT NULL),
parsed AS (
  SELECT payload_id, CAST(k - 1 AS INTEGER) AS elem_no, series_id,
         CAST(json_extract_string(vals[k], '$.start_date') AS TIMESTAMPTZ) AS ts,
         CAST(json_extract_string(vals[k], '$.value') AS DOUBLE) AS y
  FROM elems),
api AS (
  SELECT payload_id, elem_no, series_id, ts, timezone('Europe/Paris', ts) AS ds,
         CAST(timezone('Europe/Paris', ts) AS DATE) AS day, y
  FROM parsed WHERE y IS NOT NULL),
combined AS (
  SELECT series_id, ds, y, 'feed' AS source FROM feed WHERE y IS NOT NULL AND NOT isnan(y)
  UNION ALL
  SELECT series_id, ds, y, 'report' AS source FROM report WHERE y IS NOT NULL AND NOT isnan(y)
  UNION ALL
  SELECT series_id, ds, y, 'api' AS source FROM api WHERE y IS NOT NULL AND NOT isnan(y)),
ranked AS (
  SELECT series_id, ds, y FROM combined
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY CASE source WHEN 'api' THEN 3 WHEN 'feed' THEN 2 ELSE 1 END DESC,
                                      y DESC) = 1),
daily AS (
  SELECT series_id, CAST(ds AS DATE) AS ds, avg(y) AS y, sum(y) * 0.25 / 1000 AS total_gwh
  FROM ranked GROUP BY series_id, CAST(ds AS DATE)
  HAVING count(y) >= 90 AND CAST(ds AS DATE) <= DATE '2026-08-01'),
stored AS (
  SELECT series_id, ds, CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         CASE WHEN isnan(total_gwh) THEN NULL ELSE total_gwh END AS total_gwh
  FROM daily_load),
last AS (SELECT series_id, max(ds) AS last_ds FROM stored GROUP BY series_id),
updates AS (
  SELECT d.* FROM daily d JOIN last l ON d.series_id = l.series_id
  WHERE l.last_ds < DATE '2026-08-01' AND d.ds >= l.last_ds),
kept AS (
  SELECT series_id, ds, y, total_gwh FROM updates
  UNION ALL
  SELECT s.series_id, s.ds, s.y, s.total_gwh FROM stored s
  WHERE s.ds <= DATE '2026-08-01'
    AND NOT EXISTS (SELECT 1 FROM updates u WHERE u.series_id = s.series_id AND u.ds = s.ds)),
boot_days AS (
  SELECT d.* FROM daily d WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.series_id = d.series_id)),
span AS (SELECT series_id, min(ds) AS lo, max(ds) AS hi FROM boot_days GROUP BY series_id),
cal AS (
  SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM span),
fb AS (
  SELECT c.series_id, c.ds, b.y, b.total_gwh
  FROM cal c LEFT JOIN boot_days b ON c.series_id = b.series_id AND c.ds = b.ds),
n AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ds) AS rn FROM fb),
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
         wf AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
boot AS (
  SELECT series_id, ds,
    coalesce(y, CASE WHEN y_pp IS NOT NULL AND y_np IS NOT NULL
                     THEN y_pv + (y_nv - y_pv) * (rn - y_pp) / (y_np - y_pp) END,
             CASE WHEN y_np IS NULL THEN y_pv END) AS y,
    coalesce(total_gwh, CASE WHEN g_pp IS NOT NULL AND g_np IS NOT NULL
                             THEN g_pv + (g_nv - g_pv) * (rn - g_pp) / (g_np - g_pp) END,
             CASE WHEN g_np IS NULL THEN g_pv END) AS total_gwh
  FROM p)
SELECT k.series_id, k.ds, k.y, k.total_gwh,
       CASE WHEN l.last_ds >= DATE '2026-08-01' THEN 'fresh' ELSE 'stale' END AS status
FROM kept k JOIN last l ON k.series_id = l.series_id
UNION ALL
SELECT series_id, ds, y, total_gwh, 'bootstrapped' AS status FROM boot
