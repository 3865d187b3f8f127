WITH p AS (SELECT DISTINCT measurement, ts, list_sort(map_entries(tags)) AS entries, field, value_double, value_long, value_string FROM series_points),
r AS (SELECT measurement, ts, entries, max(value_long) FILTER (WHERE field = 'Year') AS y, max(value_string) FILTER (WHERE field = 'Year_Month') AS m FROM p GROUP BY 1, 2, 3),
old AS (SELECT DISTINCT a.measurement, a.ts, a.entries FROM r a JOIN r b ON a.measurement = b.measurement AND a.entries = b.entries AND a.y IS NOT DISTINCT FROM b.y
  AND a.m IS NOT DISTINCT FROM b.m AND b.ts > a.ts WHERE a.y IS NOT NULL OR a.m IS NOT NULL)
SELECT measurement, ts, map_from_entries(entries)['Country'] AS country, map_from_entries(entries)['Zone'] AS zone, map_from_entries(entries)['workers'] AS workers,
  map_from_entries(entries)['batch'] AS batch, field, value_double, value_long, value_string
FROM p ANTI JOIN old USING (measurement, ts, entries)
