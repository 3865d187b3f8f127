SELECT country, strftime(ts, '%Y_%m') AS year_month, count(*)::BIGINT AS readings,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1, 2
ORDER BY country, year_month
