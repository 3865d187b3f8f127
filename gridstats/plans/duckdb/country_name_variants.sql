SELECT r.country AS stored_country, z.country AS canonical_country, count(*)::BIGINT AS rows,
  coalesce(r.country = z.country, false) AS matches
FROM grid_readings r LEFT JOIN grid_zones z ON r.zone_id = z.zone_id
GROUP BY 1, 2
