-- with: latest_runs
SELECT run_id, start_time, end_time, state.life_cycle_state AS life_cycle_state, state.result_state AS result_state
FROM latest_runs WHERE job_id = 700000000000000
