SELECT zone_id, strftime(ts, '%Y_%m') AS year_month, count(*)::BIGINT AS readings,
  min(co2_intensity_direct) AS co2_intensity_min, max(co2_intensity_direct) AS co2_intensity_max,
  min(cfe_pct) AS cfe_pct_min, max(cfe_pct) AS cfe_pct_max
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1, 2
