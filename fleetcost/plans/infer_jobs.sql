-- with: latest_runs
SELECT CAST(job_id AS VARCHAR) AS job_id, run_name AS job_name, cluster_spec.existing_cluster_id AS existing_cluster_id,
       start_time AS job_created_time, creator_user_name AS job_creator_user_name,
       CAST(NULL AS VARCHAR) AS pause_status, CAST(NULL AS VARCHAR) AS quartz_cron_expression,
       strftime(make_timestamp((start_time // 1000) * 1000000), '%Y-%m-%d %H:%M:%S') AS schedule_desc,
       dayname(make_timestamp((start_time // 1000) * 1000000)) AS schedule_day_of_week,
       CAST(hour(make_timestamp((start_time // 1000) * 1000000)) AS INTEGER) AS schedule_hour_of_day,
       CAST(minute(make_timestamp((start_time // 1000) * 1000000)) AS INTEGER) AS schedule_min_of_hour
FROM latest_runs WHERE job_id NOT IN (SELECT job_id FROM raw_jobs)
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY start_time, run_id) = 1
