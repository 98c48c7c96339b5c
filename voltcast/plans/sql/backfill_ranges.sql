-- 180-day fetch chunks after each stored series' last day, through 2026-08-01.
WITH first AS (
  SELECT series_id, max(ds) + 1 AS f FROM daily_load GROUP BY series_id
  HAVING max(ds) + 1 <= DATE '2026-08-01'),
chunks AS (
  SELECT series_id, f,
         unnest(generate_series(0, CAST(floor(datediff('day', f, DATE '2026-08-01') / 180) AS BIGINT))) AS k
  FROM first),
c AS (
  SELECT series_id, CAST(k + 1 AS INTEGER) AS chunk_no, CAST(f + CAST(k * 180 AS INTEGER) AS DATE) AS chunk_start,
         CAST(least(f + CAST((k + 1) * 180 - 1 AS INTEGER), DATE '2026-08-01') AS DATE) AS chunk_end
  FROM chunks),
o AS (
  SELECT *,
    datediff('minute', (chunk_start::TIMESTAMP AT TIME ZONE 'Europe/Paris') AT TIME ZONE 'UTC',
             chunk_start::TIMESTAMP) AS off_s,
    datediff('minute', (chunk_end::TIMESTAMP AT TIME ZONE 'Europe/Paris') AT TIME ZONE 'UTC',
             chunk_end::TIMESTAMP) AS off_e
  FROM c)
SELECT series_id, chunk_no, chunk_start, chunk_end,
  strftime(chunk_start, '%Y-%m-%d') || 'T00:00:00' ||
    printf('%s%02d:%02d', CASE WHEN off_s < 0 THEN '-' ELSE '+' END, abs(off_s) // 60, abs(off_s) % 60)
    AS chunk_start_local,
  strftime(chunk_end, '%Y-%m-%d') || 'T23:59:59' ||
    printf('%s%02d:%02d', CASE WHEN off_e < 0 THEN '-' ELSE '+' END, abs(off_e) // 60, abs(off_e) % 60)
    AS chunk_end_local
FROM o
