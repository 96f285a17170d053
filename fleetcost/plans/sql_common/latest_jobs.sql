SELECT * FROM raw_jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
