-- with: timeline, latest_clusters
SELECT cluster_id, min_workers, max_workers, sum(ms) / 3600000 AS up_hours,
       coalesce(sum(ms) FILTER (WHERE workers <= min_workers), 0) / 3600000 AS hours_at_min,
       coalesce(sum(ms) FILTER (WHERE workers >= max_workers), 0) / 3600000 AS hours_at_max,
       min(workers) FILTER (WHERE upto * 100 >= total * 50) AS typical_workers,
       min(workers) FILTER (WHERE upto * 100 >= total * 95) AS high_workers
FROM (
  SELECT *, sum(ms) OVER (PARTITION BY cluster_id) AS total, sum(ms) OVER (PARTITION BY cluster_id ORDER BY workers) AS upto
  FROM (
    SELECT cluster_id, current_num_workers AS workers, cluster_state,
           coalesce(lead(timestamp) OVER (PARTITION BY cluster_id ORDER BY cluster_event_no),
                    (SELECT max(timestamp) FROM raw_cluster_events)) - timestamp AS ms
    FROM timeline WHERE cluster_state <> 'TERMINATED')
  WHERE cluster_state <> 'TERMINATING' AND ms > 0)
JOIN (SELECT cluster_id, autoscale.min_workers AS min_workers, autoscale.max_workers AS max_workers FROM latest_clusters) USING (cluster_id)
WHERE min_workers IS NOT NULL AND max_workers IS NOT NULL
GROUP BY cluster_id, min_workers, max_workers
