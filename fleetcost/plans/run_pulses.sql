-- with: runs
SELECT run_id, job_cluster_id, 1 AS pulse_no, job_start_time - 1 AS timestamp, false AS running FROM runs
UNION ALL SELECT run_id, job_cluster_id, 2, job_start_time, true FROM runs
UNION ALL SELECT run_id, job_cluster_id, 3, job_end_time, true FROM runs WHERE job_end_time IS NOT NULL
UNION ALL SELECT run_id, job_cluster_id, 4, job_end_time + 1, false FROM runs WHERE job_end_time IS NOT NULL
