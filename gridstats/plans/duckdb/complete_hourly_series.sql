WITH cur AS (SELECT zone_id, ts, country, zone_name, co2_intensity_direct, co2_intensity_lca, cfe_pct, renewable_pct, data_source, is_estimated, estimation_method, source_file, line_no, ingested_at FROM (SELECT *, row_number() OVER (PARTITION BY zone_id, ts ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL) WHERE rn = 1), h AS (SELECT zone_id, ts, co2_intensity_direct AS v1, cfe_pct AS v2 FROM cur WHERE minute(ts) = 0 AND second(ts) = 0),
hours AS (SELECT zone_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM h GROUP BY zone_id),
g AS (SELECT hours.zone_id, hours.ts, h.ts AS own, v1, v2 FROM hours LEFT JOIN h ON h.zone_id IS NOT DISTINCT FROM hours.zone_id AND h.ts = hours.ts),
w AS (SELECT *, last_value(own IGNORE NULLS) OVER upto AS p, first_value(own IGNORE NULLS) OVER onward AS n,
  last_value(CASE WHEN v1 IS NOT NULL THEN {'t': ts, 'v': v1} END IGNORE NULLS) OVER upto AS p1, first_value(CASE WHEN v1 IS NOT NULL THEN {'t': ts, 'v': v1} END IGNORE NULLS) OVER onward AS n1,
  last_value(CASE WHEN v2 IS NOT NULL THEN {'t': ts, 'v': v2} END IGNORE NULLS) OVER upto AS p2, first_value(CASE WHEN v2 IS NOT NULL THEN {'t': ts, 'v': v2} END IGNORE NULLS) OVER onward AS n2
  FROM g WINDOW upto AS (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), onward AS (PARTITION BY zone_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT *, CASE WHEN v1 IS NOT NULL THEN v1 WHEN date_diff('hour', p1.t, n1.t) <= 7
  THEN p1.v + (n1.v - p1.v) * date_diff('hour', p1.t, ts) / date_diff('hour', p1.t, n1.t) END AS co2_intensity, CASE WHEN v2 IS NOT NULL THEN v2 WHEN date_diff('hour', p2.t, n2.t) <= 7
  THEN p2.v + (n2.v - p2.v) * date_diff('hour', p2.t, ts) / date_diff('hour', p2.t, n2.t) END AS filled_cfe FROM w WHERE own IS NOT NULL OR date_diff('hour', p, n) <= 7)
SELECT zone_id, ts, co2_intensity, filled_cfe AS cfe_pct, v1 IS NULL AND co2_intensity IS NOT NULL AS co2_filled, v2 IS NULL AND filled_cfe IS NOT NULL AS cfe_filled FROM f
