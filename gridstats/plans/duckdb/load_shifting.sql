WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1),
h AS (SELECT z.country, ts, avg(co2_intensity_direct) AS co2 FROM cur JOIN grid_zones z USING (zone_id) WHERE co2_intensity_direct IS NOT NULL GROUP BY 1, 2)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS hours, avg(a.co2) AS co2_avg_a, avg(b.co2) AS co2_avg_b,
  avg(least(a.co2, b.co2)) AS shifted_avg, count(*) FILTER (WHERE round(a.co2, 6) < round(b.co2, 6)) AS a_cleaner_hours
FROM h a JOIN h b ON a.ts = b.ts AND a.country < b.country GROUP BY 1, 2
