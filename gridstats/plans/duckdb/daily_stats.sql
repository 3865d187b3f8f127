SELECT country, ts::DATE AS day, count(*)::BIGINT AS readings,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  min(co2_intensity_direct) AS co2_intensity_min, max(co2_intensity_direct) AS co2_intensity_max,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg,
  min(cfe_pct) AS cfe_pct_min, max(cfe_pct) AS cfe_pct_max
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL
GROUP BY 1, 2
