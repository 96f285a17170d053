SELECT r.*, c.node_type_id, c.max_workers, p.hourly_price, p.hourly_price_reserved_1_year,
       p.hourly_price_reserved_3_year, p.hourly_price_spot,
       r.job_setup_duration + r.job_execution_duration AS mins
FROM runs r
JOIN clusters c ON c.cluster_id = r.job_cluster_id
JOIN prices p ON p.sku = c.node_type_id
