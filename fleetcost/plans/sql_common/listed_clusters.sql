SELECT cluster_id, cluster_name, cluster_source, autotermination_minutes, creator_user_name, node_type_id,
       driver_node_type_id,
       coalesce(azure_attributes.spot_bid_max_price, -1.0)::DOUBLE AS spot_bid_max_price,
       coalesce(runtime_engine, 'None') AS runtime_engine, state, start_time,
       CASE WHEN terminated_time <> 0 THEN terminated_time END AS terminated_time,
       CASE WHEN length(spark_version) > 50 THEN substr(spark_version, 1, 48) || '..' ELSE spark_version END AS spark_version,
       CASE WHEN autoscale IS NOT NULL THEN autoscale.min_workers ELSE num_workers END AS min_workers,
       CASE WHEN autoscale IS NOT NULL THEN autoscale.max_workers ELSE num_workers END AS max_workers,
       true AS existing_cluster
FROM latest_clusters
