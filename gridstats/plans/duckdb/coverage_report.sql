WITH t AS (SELECT zone_id, ts, count(*) AS n FROM (SELECT zone_id, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT zone_id, strftime(ts, '%Y_%m') AS year_month,
  (day(last_day(min(ts))) * 24)::BIGINT AS expected_hours,
  count(*)::BIGINT AS present_hours,
  (day(last_day(min(ts))) * 24 - count(*))::BIGINT AS missing_hours,
  (count(*) FILTER (WHERE n > 1))::BIGINT AS repeated_hours
FROM t GROUP BY 1, 2
