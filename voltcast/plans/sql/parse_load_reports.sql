-- Readings of the monthly report files: each HH:MM line below a line holding dd/mm/yyyy
-- gives that day and time, with the 4th tab-separated field as the value (null when
-- absent or not a number). Bytes outside ASCII occur only in header and date lines, so
-- the content is read with its control bytes restored from their escaped form.
WITH f AS (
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
    AND regexp_full_match(string_split(s, chr(9))[1], '\d{2}:\d{2}'))
SELECT file_name, line_no, series_id,
       CAST(day AS TIMESTAMP) + to_hours(CAST(substr(fields[1], 1, 2) AS INTEGER))
         + to_minutes(CAST(substr(fields[1], 4, 2) AS INTEGER)) AS ds,
       CASE WHEN isnan(TRY_CAST(fields[4] AS DOUBLE)) THEN NULL
            ELSE TRY_CAST(fields[4] AS DOUBLE) END AS y
FROM readings WHERE day IS NOT NULL
