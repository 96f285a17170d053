-- with: priced
SELECT node_type_id, CAST(max(runs) AS BIGINT) AS peak_runs, CAST(max(workers) AS BIGINT) AS peak_workers FROM (
  SELECT node_type_id,
         sum(d) OVER (PARTITION BY node_type_id ORDER BY ts, d, run_id ROWS UNBOUNDED PRECEDING) AS runs,
         sum(w) OVER (PARTITION BY node_type_id ORDER BY ts, d, run_id ROWS UNBOUNDED PRECEDING) AS workers
  FROM (
    SELECT node_type_id, run_id, job_start_time AS ts, 1 AS d, coalesce(max_workers, 0) AS w FROM priced
      WHERE job_end_time IS NOT NULL AND job_end_time > job_start_time
    UNION ALL
    SELECT node_type_id, run_id, job_end_time, -1, -coalesce(max_workers, 0) FROM priced
      WHERE job_end_time IS NOT NULL AND job_end_time > job_start_time))
GROUP BY 1
