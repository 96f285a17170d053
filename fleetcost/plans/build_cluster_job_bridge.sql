-- with: latest_clusters, latest_jobs
SELECT DISTINCT * FROM (
  SELECT cluster_id, default_tags.JobId AS job_id FROM latest_clusters WHERE default_tags.JobId IS NOT NULL
  UNION ALL
  SELECT c.cluster_id, CAST(j.job_id AS VARCHAR) FROM latest_clusters c JOIN latest_jobs j
    ON j.settings.existing_cluster_id = c.cluster_id WHERE c.default_tags.JobId IS NULL)
