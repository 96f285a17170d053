-- with: latest_runs
SELECT DISTINCT p AS parameter FROM (SELECT unnest(task.spark_jar_task.parameters) AS p FROM latest_runs) WHERE contains(p, 'tenant')
