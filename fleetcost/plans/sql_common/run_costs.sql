SELECT run_id, job_id, job_run_name, node_type_id, max_workers, mins, hourly_price,
       max_workers * CAST(hourly_price AS DOUBLE) * mins / 60 AS run_cost
FROM priced
