-- with: timeline, clusters
SELECT c.cluster_name, t.* FROM timeline t JOIN clusters c USING (cluster_id)
