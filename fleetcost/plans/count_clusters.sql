SELECT count(DISTINCT cluster_id) AS cluster_count FROM raw_clusters
