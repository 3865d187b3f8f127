WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1),
v AS (SELECT zone_id, ts, 'co2_intensity' AS metric, co2_intensity_direct AS value FROM cur UNION ALL SELECT zone_id, ts, 'cfe_pct', cfe_pct FROM cur),
s AS (SELECT *, list(value) OVER (PARTITION BY zone_id, metric ORDER BY ts RANGE BETWEEN INTERVAL 72 HOUR PRECEDING AND INTERVAL 72 HOUR FOLLOWING) AS around
  FROM v WHERE value IS NOT NULL),
u AS (SELECT *, list_aggregate(around, 'median') AS usual FROM s WHERE len(around) >= 24),
d AS (SELECT *, list_aggregate(list_transform(around, lambda x: abs(x - usual)), 'median') AS spread FROM u)
SELECT zone_id, ts, metric, value, usual, spread FROM d WHERE round(abs(value - usual), 6) > round(4.5 * spread, 6)
