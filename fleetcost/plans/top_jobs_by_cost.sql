-- with: priced
SELECT node_type_id, CAST(rank AS INTEGER) AS rank, job_run_name, total_cost FROM (
  SELECT node_type_id, job_run_name, total_cost,
         row_number() OVER (PARTITION BY node_type_id ORDER BY total_cost DESC, job_run_name ASC NULLS LAST) AS rank
  FROM (SELECT node_type_id, job_run_name, sum(max_workers * CAST(hourly_price AS DOUBLE) * mins / 60) AS total_cost
        FROM priced GROUP BY 1, 2) WHERE total_cost IS NOT NULL)
WHERE rank <= 10
