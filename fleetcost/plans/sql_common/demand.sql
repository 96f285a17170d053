SELECT node_type_id, job_start_datetime_15_min_interval, max(max_workers) AS max_workers,
       CAST(sum(max_workers) AS BIGINT) AS total_workers, CAST(round(avg(max_workers)) AS BIGINT) AS avg_workers
FROM bucketed GROUP BY ALL
