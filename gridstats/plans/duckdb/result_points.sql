WITH y AS (SELECT year(ts)::BIGINT AS year, country,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  min(co2_intensity_direct) AS co2_intensity_min, max(co2_intensity_direct) AS co2_intensity_max,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg,
  min(cfe_pct) AS cfe_pct_min, max(cfe_pct) AS cfe_pct_max
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1, 2), p AS (SELECT *, make_timestamp(year, 1, 1, 0, 0, 0) AS ts FROM y WHERE year IS NOT NULL)
SELECT * FROM (
  SELECT 'query1_df' AS measurement, ts, country, 'Year' AS field, NULL::DOUBLE AS value_double, year AS value_long, NULL::VARCHAR AS value_string FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CO2_int_avg', co2_intensity_avg, NULL, NULL FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CO2_int_min', co2_intensity_min, NULL, NULL FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CO2_int_max', co2_intensity_max, NULL, NULL FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CFE_%_avg', cfe_pct_avg, NULL, NULL FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CFE_%_min', cfe_pct_min, NULL, NULL FROM p
  UNION ALL SELECT 'query1_df', ts, country, 'CFE_%_max', cfe_pct_max, NULL, NULL FROM p
) WHERE value_double IS NOT NULL OR value_long IS NOT NULL
