SELECT source_file, count(*)::BIGINT AS rows, min(ingested_at) AS first_ingested_at, max(ts) AS last_reading_ts,
  floor((epoch_us(min(ingested_at)) - epoch_us(max(ts))) / 3600000000.0)::BIGINT AS delay_hours
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1
ORDER BY delay_hours DESC NULLS LAST, source_file
