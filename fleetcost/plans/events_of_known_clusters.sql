-- with: clusters
SELECT DISTINCT * FROM raw_cluster_events WHERE cluster_id IN (SELECT cluster_id FROM clusters)
