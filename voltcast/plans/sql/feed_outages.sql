-- Every unbroken stretch of quarter hours without a reading, from a list of all quarter hours.
WITH r AS (
  SELECT series_id, ds, area, CASE WHEN isnan(y) THEN NULL ELSE y END AS y, received_at
  FROM load_readings),
latest AS (
  SELECT * FROM r
  QUALIFY row_number() OVER (PARTITION BY series_id, ds
                             ORDER BY received_at DESC, y DESC NULLS LAST, area DESC) = 1),
actuals AS (
  SELECT series_id, CAST(ds AS DATE) AS ds FROM latest WHERE y IS NOT NULL
  GROUP BY series_id, CAST(ds AS DATE) HAVING count(y) >= 90),
filled AS (SELECT DISTINCT series_id, time_bucket(INTERVAL 15 MINUTE, ds) AS slot FROM latest WHERE y IS NOT NULL),
grid AS (
  SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 15 MINUTE)) AS slot FROM filled),
numbered AS (
  SELECT slot, row_number() OVER (ORDER BY slot) AS nth FROM grid
  -- The hour that the clock change skips.
  WHERE NOT (slot >= TIMESTAMP '2026-03-29 02:00:00' AND slot < TIMESTAMP '2026-03-29 03:00:00')),
starts AS (SELECT series_id, min(slot) AS start FROM filled GROUP BY series_id),
missing AS (
  SELECT s.series_id, n.slot, n.nth, n.nth - row_number() OVER (PARTITION BY s.series_id ORDER BY n.slot) AS stretch
  FROM starts s JOIN numbered n ON n.slot >= s.start
       ANTI JOIN filled f ON f.series_id = s.series_id AND f.slot = n.slot)
SELECT m.series_id, min(m.slot) AS first_slot, max(m.slot) AS last_slot, count(*) AS n_slots,
       max(m.nth) = (SELECT max(nth) FROM numbered) AS ongoing,
       count(DISTINCT CASE WHEN a.ds IS NULL THEN CAST(m.slot AS DATE) END) AS days_lost
FROM missing m LEFT JOIN actuals a ON a.series_id = m.series_id AND a.ds = CAST(m.slot AS DATE)
GROUP BY m.series_id, m.stretch
