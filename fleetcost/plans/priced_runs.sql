-- with: run_costs
SELECT * FROM run_costs
