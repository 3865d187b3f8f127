WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1)
SELECT z.country, year(cur.ts)::BIGINT AS year, count(*)::BIGINT AS readings,
  (count(*) FILTER (WHERE is_estimated))::BIGINT AS estimated,
  (count(*) FILTER (WHERE is_estimated IS NULL))::BIGINT AS unknown,
  (count(*) FILTER (WHERE is_estimated))::DOUBLE / nullif(count(*) - count(*) FILTER (WHERE is_estimated IS NULL), 0) AS estimated_share
FROM cur LEFT JOIN grid_zones z ON cur.zone_id = z.zone_id
GROUP BY 1, 2
