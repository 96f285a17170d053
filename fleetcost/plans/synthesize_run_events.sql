-- with: inferred_clusters
SELECT CAST(e.no AS BIGINT) AS cluster_event_no, s.cluster_id, e.ts AS timestamp,
       make_timestamp((e.ts // 1000) * 1000000) AS timestamp_dt, e.state AS cluster_state, e.flag AS cluster_status_flag,
       c.min_workers AS cluster_min_workers, c.max_workers AS cluster_max_workers,
       c.min_workers AS current_num_workers, c.min_workers AS target_num_workers
FROM (SELECT cluster_instance.cluster_id AS cluster_id, min(start_time) AS first_start, max(end_time) AS last_end,
             bool_or(end_time = 0) AS open
      FROM latest_runs WHERE cluster_instance.cluster_id IS NOT NULL GROUP BY 1) s
JOIN inferred_clusters c USING (cluster_id),
LATERAL (SELECT 1 AS no, s.first_start AS ts, 'RUNNING' AS state, true AS flag
         UNION ALL SELECT 2, s.last_end, 'TERMINATING', false WHERE NOT s.open) e
