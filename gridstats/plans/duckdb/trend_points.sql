WITH m AS (SELECT strftime(ts, '%Y_%m') AS year_month,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings WHERE country = 'Valtoria')
GROUP BY 1), p AS (SELECT *, make_timestamp(left(year_month, 4)::INT, right(year_month, 2)::INT, 1, 0, 0, 0) AS ts FROM m WHERE year_month IS NOT NULL)
SELECT * FROM (
  SELECT 'query2_df' AS measurement, ts, 'Valtoria' AS country, 'Year_Month' AS field, NULL::DOUBLE AS value_double, NULL::BIGINT AS value_long, year_month AS value_string FROM p
  UNION ALL SELECT 'query2_df', ts, 'Valtoria', 'CO2_int_avg', co2_intensity_avg, NULL, NULL FROM p
  UNION ALL SELECT 'query2_df', ts, 'Valtoria', 'CFE_%_avg', cfe_pct_avg, NULL, NULL FROM p
) WHERE value_double IS NOT NULL OR value_string IS NOT NULL
