WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, run_num, started_at ORDER BY run_id) AS rn FROM job_runs) WHERE rn = 1),
n AS (SELECT batch_id, run_num, count(*) AS c FROM r GROUP BY 1, 2)
SELECT r.batch_id, min(measurement) AS measurement, min(workers) AS workers, min(datanodes) AS datanodes,
  count(*)::BIGINT AS runs, max(r.run_num) AS max_run_num,
  (SELECT count(*) FROM n WHERE n.batch_id = r.batch_id AND n.c > 1)::BIGINT AS repeated_run_nums,
  (count(*) FILTER (WHERE job_time IS NULL))::BIGINT AS failed_runs,
  min(started_at) AS first_started_at, max(started_at) AS last_started_at
FROM r GROUP BY r.batch_id ORDER BY 1
