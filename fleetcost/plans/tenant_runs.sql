-- with: latest_runs
SELECT run_id, job_id, run_name, task.spark_jar_task.parameters AS parameters FROM latest_runs
WHERE coalesce(list_bool_or([contains(p, 'tenant-orion') for p in task.spark_jar_task.parameters]), false)
