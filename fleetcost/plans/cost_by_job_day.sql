-- with: run_costs, runs
SELECT c.job_id, CAST(r.job_start_time_dt AS DATE) AS day, count(*) AS runs, sum(c.mins) AS total_runtime_mins,
       sum(c.run_cost) AS total_cost
FROM run_costs c JOIN runs r USING (run_id) GROUP BY 1, 2
