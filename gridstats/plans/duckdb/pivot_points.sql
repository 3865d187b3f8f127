SELECT measurement, ts,
  map_from_entries(tagset)['Country'] AS country, map_from_entries(tagset)['Zone'] AS zone,
  map_from_entries(tagset)['workers'] AS workers, map_from_entries(tagset)['batch'] AS batch,
  max(value_long) FILTER (WHERE field = 'Year') AS year,
  max(value_string) FILTER (WHERE field = 'Year_Month') AS year_month,
  max(value_double) FILTER (WHERE field = 'CO2_int_avg') AS co2_int_avg,
  max(value_double) FILTER (WHERE field = 'CO2_int_min') AS co2_int_min,
  max(value_double) FILTER (WHERE field = 'CO2_int_max') AS co2_int_max,
  max(value_double) FILTER (WHERE field = 'CFE_%_avg') AS cfe_pct_avg,
  max(value_double) FILTER (WHERE field = 'CFE_%_min') AS cfe_pct_min,
  max(value_double) FILTER (WHERE field = 'CFE_%_max') AS cfe_pct_max,
  max(value_double) FILTER (WHERE field = 'job_time') AS job_time,
  max(value_long) FILTER (WHERE field = 'run_num') AS run_num
FROM (SELECT *, list_sort(map_entries(tags)) AS tagset FROM series_points)
GROUP BY measurement, ts, tagset
