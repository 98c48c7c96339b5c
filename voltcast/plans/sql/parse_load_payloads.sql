-- Realised readings of each landed load payload: the values of its REALISED blocks with a
-- non-null value, their position in the block, the start instant and its Paris wall clock.
WITH valid AS (SELECT payload_id, series_id, body FROM load_payloads WHERE json_valid(body)),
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
  FROM elems)
SELECT payload_id, elem_no, series_id, ts, timezone('Europe/Paris', ts) AS ds,
       CAST(timezone('Europe/Paris', ts) AS DATE) AS day, y
FROM parsed WHERE y IS NOT NULL
