-- Per series (stored history or feed): last day with data, the day a 30-day horizon needs,
-- the school calendar's last day, and whether the horizon runs past it.
WITH days AS (
  SELECT series_id, ds FROM daily_load
  UNION ALL
  SELECT series_id, CAST(ds AS DATE) AS ds FROM load_readings),
last AS (SELECT series_id, max(ds) AS last_day FROM days GROUP BY series_id),
cal AS (SELECT max(period_end) AS calendar_end FROM school_periods)
SELECT series_id, last_day, CAST(last_day + 30 AS DATE) AS needed_until, calendar_end,
       CAST(last_day + 30 AS DATE) > calendar_end AS overrun
FROM last CROSS JOIN cal
