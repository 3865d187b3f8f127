WITH t AS (SELECT DISTINCT zone_id, ts FROM (SELECT zone_id, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL),
b AS (SELECT zone_id, min(ts) AS lo, max(ts) AS hi FROM t GROUP BY 1),
hours AS (
  SELECT zone_id, unnest(generate_series(
    CASE WHEN date_trunc('hour', lo) = lo THEN lo ELSE date_trunc('hour', lo) + INTERVAL 1 HOUR END,
    date_trunc('hour', hi), INTERVAL 1 HOUR)) AS h
  FROM b),
missing AS (SELECT hours.zone_id, hours.h FROM hours ANTI JOIN t ON t.zone_id = hours.zone_id AND t.ts = hours.h),
runs AS (SELECT zone_id, h, h - to_hours(row_number() OVER (PARTITION BY zone_id ORDER BY h)) AS grp FROM missing)
SELECT zone_id, min(h) AS gap_start, max(h) AS gap_end, count(*)::BIGINT AS missing_hours FROM runs GROUP BY zone_id, grp
