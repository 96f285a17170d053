-- with: latest_jobs
SELECT * FROM (
  SELECT job_id, settings.name AS job_name,
         CASE WHEN settings.spark_python_task IS NOT NULL AND settings.schedule IS NOT NULL THEN 'python'
              WHEN settings.existing_cluster_id IS NOT NULL AND settings.existing_cluster_id <> '' THEN 'pinned'
              WHEN settings.new_cluster IS NOT NULL AND settings.new_cluster <> '' THEN 'new_cluster' END AS job_class
  FROM latest_jobs) WHERE job_class IS NOT NULL
