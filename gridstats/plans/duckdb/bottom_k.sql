WITH means AS (
  SELECT zone_id, strftime(ts, '%Y_%m') AS year_month,
    sum(round(co2_intensity_direct * 100)::BIGINT)::DOUBLE / (count(co2_intensity_direct) * 100.0) AS co2_intensity_avg
  FROM (SELECT *, CASE WHEN regexp_full_match(datetime_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(datetime_utc, '%Y-%m-%d %H:%M:%S') END AS ts FROM grid_readings) WHERE ts IS NOT NULL AND co2_intensity_direct IS NOT NULL
  GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY co2_intensity_avg ASC, year_month, zone_id)::BIGINT AS rank, zone_id, year_month, co2_intensity_avg
FROM means ORDER BY co2_intensity_avg ASC, year_month, zone_id LIMIT 10
