SELECT ts, tags['workers'] AS workers, tags['batch'] AS batch,
  max(value_long) FILTER (WHERE field = 'run_num') AS run_num,
  max(value_double) FILTER (WHERE field = 'job_time') AS job_time
FROM series_points
WHERE measurement = 'perf_query1_rdd_csv'
  AND ts >= TIMESTAMP '2000-01-01 00:00:00' AND ts < TIMESTAMP '2030-01-01 06:00:00'
  AND field IN ('job_time', 'run_num')
GROUP BY 1, 2, 3
ORDER BY 1
