WITH trend AS (SELECT strftime(ts, '%Y_%m') AS year_month,
  (CASE WHEN count(co2_intensity_direct) > 0 THEN (sign(sum(round(co2_intensity_direct * 100)::BIGINT)) * ((2 * abs(sum(round(co2_intensity_direct * 100)::BIGINT)::HUGEINT * 10000) + count(co2_intensity_direct)) // (2 * count(co2_intensity_direct))))::DOUBLE / 1000000.0 END) AS co2_intensity_avg,
  (CASE WHEN count(cfe_pct) > 0 THEN (sign(sum(round(cfe_pct * 100)::BIGINT)) * ((2 * abs(sum(round(cfe_pct * 100)::BIGINT)::HUGEINT * 10000) + count(cfe_pct)) // (2 * count(cfe_pct))))::DOUBLE / 1000000.0 END) AS cfe_pct_avg
FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings WHERE country = 'Valtoria')
GROUP BY 1),
blocks AS (
  SELECT *, 'co2_intensity' AS metric, 'highest' AS direction, 0 AS block,
    row_number() OVER (ORDER BY co2_intensity_avg DESC, year_month ASC NULLS LAST) AS rank FROM trend WHERE co2_intensity_avg IS NOT NULL
  UNION ALL
  SELECT *, 'co2_intensity', 'lowest', 1,
    row_number() OVER (ORDER BY co2_intensity_avg ASC, year_month ASC NULLS LAST) FROM trend WHERE co2_intensity_avg IS NOT NULL
  UNION ALL
  SELECT *, 'cfe_pct', 'highest', 2,
    row_number() OVER (ORDER BY cfe_pct_avg DESC, year_month ASC NULLS LAST) FROM trend WHERE cfe_pct_avg IS NOT NULL
  UNION ALL
  SELECT *, 'cfe_pct', 'lowest', 3,
    row_number() OVER (ORDER BY cfe_pct_avg ASC, year_month ASC NULLS LAST) FROM trend WHERE cfe_pct_avg IS NOT NULL
)
SELECT year_month, co2_intensity_avg, cfe_pct_avg, metric, direction, rank::BIGINT AS rank
FROM blocks WHERE rank <= 5 ORDER BY block, rank
