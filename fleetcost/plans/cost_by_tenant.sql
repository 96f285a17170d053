-- with: run_costs, latest_runs
SELECT p.tenant_pattern, count(m.run_id) AS runs, sum(m.mins) AS total_runtime_mins, sum(m.run_cost) AS total_cost
FROM (VALUES ('tenant-orion'), ('tenant-vega'), ('tenant=lyra'), ('Tenant-'), ('none-such')) p(tenant_pattern)
LEFT JOIN (
  SELECT c.run_id, c.mins, c.run_cost, r.task.spark_jar_task.parameters AS params
  FROM run_costs c JOIN latest_runs r USING (run_id)) m
  ON coalesce(list_bool_or([contains(x, p.tenant_pattern) for x in m.params]), false)
GROUP BY 1
