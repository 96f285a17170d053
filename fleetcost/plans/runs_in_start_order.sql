-- with: runs
SELECT row_number() OVER (ORDER BY job_start_time, run_id) AS position, run_id, job_id, job_run_name, job_start_time_dt FROM runs
