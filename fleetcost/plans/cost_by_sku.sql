-- with: priced
SELECT node_type_id, sum(mins) AS total_runtime_mins, avg(mins) AS avg_runtime_mins,
       sum(CAST(hourly_price AS DOUBLE) * mins / 60) AS total_cost,
       sum(mins) / nullif(date_diff('day', min(job_start_time_dt)::DATE, max(job_end_time_dt)::DATE), 0) AS avg_daily_runtime_mins,
       sum(CAST(hourly_price AS DOUBLE) * mins / 60)
         / nullif(date_diff('day', min(job_start_time_dt)::DATE, max(job_end_time_dt)::DATE), 0) AS avg_daily_run_cost
FROM priced GROUP BY node_type_id
