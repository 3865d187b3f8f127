SELECT measurement, ts, tags['Country'] AS country, tags['Zone'] AS zone, tags['workers'] AS workers, tags['batch'] AS batch,
  cardinality(tags)::INTEGER AS tag_count, field, value_double, value_long, value_string
FROM series_points
WHERE measurement = 'query1_rdd' AND tags['Country'] IN ('Valtoria', 'Norrheim')
  AND ts >= TIMESTAMP '2000-01-01 00:00:00' AND ts < TIMESTAMP '2030-01-01 06:00:00'
  AND field IN ('Year', 'CO2_int_avg', 'CFE_%_avg')
