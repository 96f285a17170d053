-- with: latest_runs
SELECT run_id, job_id, start_time, state.life_cycle_state AS life_cycle_state,
       (epoch_us((SELECT max(fetched_at) FROM raw_runs)) // 1000 - start_time) / 60000 AS age_minutes
FROM latest_runs WHERE end_time = 0
