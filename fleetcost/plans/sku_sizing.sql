-- with: demand
SELECT node_type_id, max(max_workers) AS max_of_max_workers, max(avg_workers) AS max_of_avg_workers,
       max(total_workers) AS max_of_total_workers
FROM demand GROUP BY node_type_id
