SELECT measurement, ts, tags['Country'] AS country, tags['Zone'] AS zone, tags['workers'] AS workers, tags['batch'] AS batch,
  cardinality(tags)::INTEGER AS tag_count, field, value_double, value_long, value_string
FROM series_points
