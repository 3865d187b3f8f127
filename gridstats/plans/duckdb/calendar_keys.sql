SELECT source_file, line_no, country, zone_id, ts, year(ts)::BIGINT AS year, month(ts)::INTEGER AS month,
  strftime(ts, '%Y_%m') AS year_month, ts::DATE AS day, hour(ts)::INTEGER AS hour_of_day
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
