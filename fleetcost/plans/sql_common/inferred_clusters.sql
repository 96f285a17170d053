SELECT r.cluster_instance.cluster_id AS cluster_id,
       'job-' || CAST(r.job_id AS VARCHAR) || '-run-' || CAST(r.run_id AS VARCHAR) AS cluster_name,
       'JOB' AS cluster_source, 0 AS autotermination_minutes, r.creator_user_name,
       r.cluster_spec.new_cluster.node_type_id AS node_type_id,
       r.cluster_spec.new_cluster.node_type_id AS driver_node_type_id,
       -1.0::DOUBLE AS spot_bid_max_price, 'None' AS runtime_engine, CAST(NULL AS VARCHAR) AS state,
       r.start_time, CASE WHEN r.end_time <> 0 THEN r.end_time END AS terminated_time,
       CASE WHEN length(r.cluster_spec.new_cluster.spark_version) > 50
            THEN substr(r.cluster_spec.new_cluster.spark_version, 1, 48) || '..'
            ELSE r.cluster_spec.new_cluster.spark_version END AS spark_version,
       coalesce(r.cluster_spec.new_cluster.num_workers, r.cluster_spec.new_cluster.autoscale.min_workers) AS min_workers,
       coalesce(r.cluster_spec.new_cluster.num_workers, r.cluster_spec.new_cluster.autoscale.max_workers) AS max_workers,
       false AS existing_cluster
FROM latest_runs r
WHERE r.cluster_spec.new_cluster IS NOT NULL AND r.cluster_instance.cluster_id IS NOT NULL
  AND r.cluster_instance.cluster_id NOT IN (SELECT cluster_id FROM raw_clusters)
QUALIFY row_number() OVER (PARTITION BY r.cluster_instance.cluster_id ORDER BY r.start_time, r.run_id) = 1
