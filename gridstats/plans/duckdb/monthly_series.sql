SELECT ts, tags['Country'] AS country, tags['Zone'] AS zone,
  max(value_string) FILTER (WHERE field = 'Year_Month') AS year_month,
  max(value_double) FILTER (WHERE field = 'CO2_int_avg') AS co2_int_avg,
  max(value_double) FILTER (WHERE field = 'CFE_%_avg') AS cfe_pct_avg
FROM series_points
WHERE measurement = 'query2_rdd'
  AND ts >= TIMESTAMP '2000-01-01 00:00:00' AND ts < TIMESTAMP '2030-01-01 06:00:00'
  AND field IN ('Year_Month', 'CO2_int_avg', 'CFE_%_avg')
GROUP BY 1, 2, 3
ORDER BY 1
