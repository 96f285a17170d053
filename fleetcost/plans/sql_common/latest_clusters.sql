SELECT * FROM raw_clusters
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, page_no DESC, page_pos DESC) = 1
