-- with: runs
SELECT job_id, count(*) AS runs,
       count(*) FILTER (WHERE job_result_state = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE job_result_state IN ('FAILED', 'TIMEDOUT')) AS failed,
       count(*) FILTER (WHERE job_result_state = 'CANCELED') AS canceled,
       count(*) FILTER (WHERE job_is_running) AS running,
       count(*) FILTER (WHERE NOT coalesce(job_result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED') OR job_is_running, false)) AS other,
       count(*) FILTER (WHERE job_result_state IN ('FAILED', 'TIMEDOUT'))
         / nullif(count(*) FILTER (WHERE job_result_state IN ('SUCCESS', 'FAILED', 'TIMEDOUT', 'CANCELED')), 0) AS failure_rate
FROM runs GROUP BY 1
