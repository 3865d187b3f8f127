WITH t AS (SELECT r.*, z.country AS listed, year(ts)::BIGINT AS year, strftime(ingested_at, '%Y_%m') AS landed
  FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) r LEFT JOIN grid_zones z ON z.zone_id = r.zone_id WHERE ts IS NOT NULL),
m AS (SELECT DISTINCT listed, year, landed AS landed_month FROM t),
v AS (SELECT m.*, t.co2_intensity_direct, t.cfe_pct,
  row_number() OVER (PARTITION BY m.listed, m.year, m.landed_month, t.zone_id, t.ts ORDER BY t.ingested_at DESC, t.source_file DESC, t.line_no DESC) AS rn
  FROM m JOIN t ON t.listed IS NOT DISTINCT FROM m.listed AND t.year = m.year AND t.landed <= m.landed_month)
SELECT listed AS country, year, landed_month, count(*)::BIGINT AS readings, avg(co2_intensity_direct) AS co2_intensity_avg, avg(cfe_pct) AS cfe_pct_avg
FROM v WHERE rn = 1 GROUP BY 1, 2, 3
