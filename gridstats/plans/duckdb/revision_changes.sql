WITH v AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL),
k AS (SELECT zone_id, ts, count(DISTINCT source_file) AS versions FROM v GROUP BY 1, 2 HAVING count(DISTINCT source_file) >= 2),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at, source_file, line_no) AS rn FROM v) WHERE rn = 1),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM v) WHERE rn = 1)
SELECT k.zone_id, k.ts, k.versions::BIGINT AS versions,
  f.co2_intensity_direct AS first_co2, c.co2_intensity_direct AS current_co2,
  f.cfe_pct AS first_cfe, c.cfe_pct AS current_cfe,
  f.ingested_at AS first_ingested_at, c.ingested_at AS current_ingested_at
FROM k JOIN f ON f.zone_id = k.zone_id AND f.ts = k.ts JOIN c ON c.zone_id = k.zone_id AND c.ts = k.ts
