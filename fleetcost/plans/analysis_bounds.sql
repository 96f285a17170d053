-- with: runs
SELECT CAST(CAST(min(job_start_time_dt) AS DATE) AS TIMESTAMP) AS begin_datetime, max(job_end_time_dt) AS end_datetime FROM runs
