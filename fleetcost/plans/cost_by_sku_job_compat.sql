-- with: priced
SELECT node_type_id, job_run_name, sum(mins) AS total_runtime_mins, avg(mins) AS avg_runtime_mins,
       sum(max_workers * CAST(hourly_price AS DOUBLE) * mins) AS total_cost,
       sum(mins) / nullif(date_diff('day', min(job_start_time_dt)::DATE, max(job_end_time_dt)::DATE), 0) AS avg_daily_runtime_mins,
       sum(max_workers * CAST(hourly_price AS DOUBLE) * mins)
         / nullif(date_diff('day', min(job_start_time_dt)::DATE, max(job_end_time_dt)::DATE), 0) AS avg_daily_run_cost
FROM priced GROUP BY node_type_id, job_run_name
