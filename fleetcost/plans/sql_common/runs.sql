SELECT CAST(job_id AS VARCHAR) AS job_id, run_id, run_name AS job_run_name,
       cluster_instance.cluster_id AS job_cluster_id,
       start_time AS job_start_time, make_timestamp((start_time // 1000) * 1000000) AS job_start_time_dt,
       CASE WHEN end_time <> 0 THEN end_time END AS job_end_time,
       CASE WHEN end_time <> 0 THEN make_timestamp((end_time // 1000) * 1000000) END AS job_end_time_dt,
       CAST(execution_duration AS DOUBLE) / 60000 AS job_execution_duration,
       CAST(setup_duration AS DOUBLE) / 60000 AS job_setup_duration,
       state.result_state AS job_result_state, state.life_cycle_state AS job_life_cycle_state,
       CASE WHEN length(coalesce(state.state_message, '')) >= 400 THEN substr(state.state_message, 1, 397) || '..'
            ELSE coalesce(state.state_message, '') END AS job_state_message,
       coalesce(state.user_cancelled_or_timeout, false) AS job_user_cancelled_or_timeout,
       run_page_url AS job_run_page_url, run_type AS job_run_type, end_time = 0 AS job_is_running
FROM latest_runs
