-- Feed (current reading per interval), report and API readings in one table with their
-- source; null readings dropped, duplicates kept.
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
  FROM parsed WHERE y IS NOT NULL)
SELECT series_id, ds, y, 'feed' AS source FROM feed WHERE y IS NOT NULL AND NOT isnan(y)
UNION ALL
SELECT series_id, ds, y, 'report' AS source FROM report WHERE y IS NOT NULL AND NOT isnan(y)
UNION ALL
SELECT series_id, ds, y, 'api' AS source FROM api WHERE y IS NOT NULL AND NOT isnan(y)
