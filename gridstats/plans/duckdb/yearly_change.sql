WITH y AS (SELECT year(ts)::BIGINT AS year, country,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  min(co2_intensity_direct) AS co2_intensity_min, max(co2_intensity_direct) AS co2_intensity_max,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg,
  min(cfe_pct) AS cfe_pct_min, max(cfe_pct) AS cfe_pct_max
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1, 2)
SELECT a.country, a.year, a.co2_intensity_avg, a.cfe_pct_avg,
  a.co2_intensity_avg - b.co2_intensity_avg AS co2_intensity_change,
  a.cfe_pct_avg - b.cfe_pct_avg AS cfe_pct_change
FROM y a LEFT JOIN y b ON a.country IS NOT DISTINCT FROM b.country AND b.year = a.year - 1
WHERE a.year IS NOT NULL
