-- with: run_costs, latest_runs
SELECT lower(trim(r.creator_user_name)) AS creator, count(*) AS runs, sum(c.mins) AS total_runtime_mins, sum(c.run_cost) AS total_cost
FROM run_costs c JOIN latest_runs r USING (run_id) GROUP BY 1
