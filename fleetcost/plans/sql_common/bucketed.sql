SELECT run_id, job_run_name, node_type_id, job_start_time_dt,
       CAST(date_diff('minute', b.begin_datetime, job_start_time_dt) AS INTEGER) AS diff,
       CAST(ceil(date_diff('minute', b.begin_datetime, job_start_time_dt) / 15) * 15 AS INTEGER) AS diff_round_up,
       b.begin_datetime + to_minutes(CAST(ceil(date_diff('minute', b.begin_datetime, job_start_time_dt) / 15) * 15 AS BIGINT))
         AS job_start_datetime_15_min_interval,
       max_workers
FROM priced, (SELECT CAST(CAST(min(job_start_time_dt) AS DATE) AS TIMESTAMP) AS begin_datetime FROM runs) b
