SELECT strftime(ts, '%Y_%m') AS year_month,
  (CASE WHEN count(co2_intensity_direct) > 0 THEN (sign(sum(round(co2_intensity_direct * 100)::BIGINT)) * ((2 * abs(sum(round(co2_intensity_direct * 100)::BIGINT)::HUGEINT * 10000) + count(co2_intensity_direct)) // (2 * count(co2_intensity_direct))))::DOUBLE / 1000000.0 END) AS co2_intensity_avg,
  (CASE WHEN count(cfe_pct) > 0 THEN (sign(sum(round(cfe_pct * 100)::BIGINT)) * ((2 * abs(sum(round(cfe_pct * 100)::BIGINT)::HUGEINT * 10000) + count(cfe_pct)) // (2 * count(cfe_pct))))::DOUBLE / 1000000.0 END) AS cfe_pct_avg
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings WHERE country = 'Valtoria')
GROUP BY 1
ORDER BY year_month
