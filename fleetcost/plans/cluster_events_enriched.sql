-- with: timeline, clusters
SELECT c.cluster_name, c.node_type_id, c.autotermination_minutes, c.cluster_source, c.min_workers, c.max_workers, t.*
FROM timeline t LEFT JOIN clusters c USING (cluster_id)
