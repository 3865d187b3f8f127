SELECT source_file, line_no, len(reasons) = 0 AS valid, reasons
FROM (
  SELECT source_file, line_no, list_filter([
      CASE WHEN ts IS NULL THEN 'bad_time' END,
      CASE WHEN country IS NULL OR regexp_full_match(country, '\s*') THEN 'no_country' END,
      CASE WHEN co2_intensity_direct IS NULL THEN 'no_co2' END,
      CASE WHEN co2_intensity_direct < 0 THEN 'negative_co2' END,
      CASE WHEN cfe_pct IS NULL THEN 'no_cfe' END,
      CASE WHEN cfe_pct < 0 OR cfe_pct > 100 THEN 'cfe_out_of_range' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
)
