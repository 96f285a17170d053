-- with: runs, clusters, prices
SELECT c.node_type_id, count(*) AS runs, sum(r.job_setup_duration + r.job_execution_duration) AS total_runtime_mins
FROM runs r JOIN clusters c ON c.cluster_id = r.job_cluster_id
WHERE c.node_type_id IS NOT NULL AND c.node_type_id NOT IN (SELECT sku FROM prices WHERE hourly_price IS NOT NULL)
GROUP BY 1
