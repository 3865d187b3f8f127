WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL AND is_estimated) WHERE rn = 1)
SELECT e.estimation_method, count(*)::BIGINT AS pairs,
  avg(e.co2_intensity_direct - cur.co2_intensity_direct) AS co2_error_avg, avg(abs(e.co2_intensity_direct - cur.co2_intensity_direct)) AS co2_abs_error_avg,
  avg(e.cfe_pct - cur.cfe_pct) AS cfe_error_avg, avg(abs(e.cfe_pct - cur.cfe_pct)) AS cfe_abs_error_avg
FROM e JOIN cur ON e.zone_id IS NOT DISTINCT FROM cur.zone_id AND e.ts = cur.ts AND NOT cur.is_estimated
GROUP BY 1
