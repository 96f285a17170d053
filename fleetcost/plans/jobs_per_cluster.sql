-- with: latest_jobs
SELECT settings.existing_cluster_id AS cluster_id, list(job_id ORDER BY page_no, page_pos) AS job_ids
FROM latest_jobs WHERE settings.existing_cluster_id IS NOT NULL AND settings.existing_cluster_id <> '' GROUP BY 1
