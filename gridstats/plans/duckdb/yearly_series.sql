SELECT ts, tags['Country'] AS country, tags['Zone'] AS zone,
  max(value_long) FILTER (WHERE field = 'Year') AS year,
  max(value_double) FILTER (WHERE field = 'CO2_int_avg') AS co2_int_avg,
  max(value_double) FILTER (WHERE field = 'CFE_%_avg') AS cfe_pct_avg
FROM series_points
WHERE measurement = 'query1_rdd' AND tags['Country'] IN ('Valtoria', 'Norrheim')
  AND ts >= TIMESTAMP '2000-01-01 00:00:00' AND ts < TIMESTAMP '2030-01-01 06:00:00'
  AND field IN ('Year', 'CO2_int_avg', 'CFE_%_avg')
GROUP BY 1, 2, 3
ORDER BY 1
