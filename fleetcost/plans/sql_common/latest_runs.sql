SELECT * FROM raw_runs
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
