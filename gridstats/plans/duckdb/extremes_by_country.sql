WITH monthly AS (SELECT country, strftime(ts, '%Y_%m') AS year_month, count(*)::BIGINT AS readings,
  sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (nullif(count(co2_intensity_direct), 0) * 100.0) AS co2_intensity_avg,
  sum(round(cfe_pct * 100)::BIGINT)::DOUBLE / (nullif(count(cfe_pct), 0) * 100.0) AS cfe_pct_avg
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings)
GROUP BY 1, 2),
blocks AS (
  SELECT country, year_month, co2_intensity_avg, cfe_pct_avg, 'co2_intensity' AS metric, 'highest' AS direction,
    row_number() OVER (PARTITION BY country ORDER BY co2_intensity_avg DESC, year_month ASC NULLS LAST) AS rank FROM monthly WHERE co2_intensity_avg IS NOT NULL
  UNION ALL
  SELECT country, year_month, co2_intensity_avg, cfe_pct_avg, 'co2_intensity', 'lowest',
    row_number() OVER (PARTITION BY country ORDER BY co2_intensity_avg ASC, year_month ASC NULLS LAST) FROM monthly WHERE co2_intensity_avg IS NOT NULL
  UNION ALL
  SELECT country, year_month, co2_intensity_avg, cfe_pct_avg, 'cfe_pct', 'highest',
    row_number() OVER (PARTITION BY country ORDER BY cfe_pct_avg DESC, year_month ASC NULLS LAST) FROM monthly WHERE cfe_pct_avg IS NOT NULL
  UNION ALL
  SELECT country, year_month, co2_intensity_avg, cfe_pct_avg, 'cfe_pct', 'lowest',
    row_number() OVER (PARTITION BY country ORDER BY cfe_pct_avg ASC, year_month ASC NULLS LAST) FROM monthly WHERE cfe_pct_avg IS NOT NULL
)
SELECT country, metric, direction, rank::BIGINT AS rank, year_month, co2_intensity_avg, cfe_pct_avg FROM blocks WHERE rank <= 5
