-- with: runs, run_costs
SELECT f.job_id, arg_min(f.run_id, (f.job_start_time, f.run_id)) AS first_run_id, count(*) AS failed_runs,
       min(f.job_start_time) AS failed_from, any_value(s.job_end_time) AS recovered_at,
       (any_value(s.job_end_time) - min(f.job_start_time)) / 3600000 AS recovery_hours, sum(c.run_cost) AS failed_cost
FROM (
  SELECT r.*, (SELECT min((s.job_start_time, s.run_id)) FROM runs s WHERE s.job_id = r.job_id AND s.job_result_state = 'SUCCESS'
               AND (s.job_start_time, s.run_id) > (r.job_start_time, r.run_id)) AS next_success
  FROM runs r WHERE r.job_result_state IN ('FAILED', 'TIMEDOUT')) f
LEFT JOIN runs s ON s.run_id = f.next_success[2]
LEFT JOIN run_costs c ON c.run_id = f.run_id
GROUP BY f.job_id, f.next_success
