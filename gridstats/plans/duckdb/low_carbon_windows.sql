WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1), h AS (SELECT * FROM cur WHERE minute(ts) = 0 AND second(ts) = 0 AND co2_intensity_direct IS NOT NULL),
w AS (SELECT a.zone_id, a.ts, (a.co2_intensity_direct + b.co2_intensity_direct + c.co2_intensity_direct + d.co2_intensity_direct) / 4 AS mean
  FROM h a
  JOIN h b ON b.zone_id IS NOT DISTINCT FROM a.zone_id AND b.ts = a.ts + INTERVAL 1 HOUR
  JOIN h c ON c.zone_id IS NOT DISTINCT FROM a.zone_id AND c.ts = a.ts + INTERVAL 2 HOUR
  JOIN h d ON d.zone_id IS NOT DISTINCT FROM a.zone_id AND d.ts = a.ts + INTERVAL 3 HOUR)
SELECT zone_id, ts::DATE AS day, arg_min(ts, (round(mean, 6), ts)) AS window_start, arg_min(mean, (round(mean, 6), ts)) AS lowest_avg, max(mean) AS highest_avg
FROM w GROUP BY 1, 2
