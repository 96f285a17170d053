-- with: latest_clusters
SELECT cluster_id, cluster_name, state, node_type_id FROM latest_clusters WHERE cluster_name = 'shared-analytics'
