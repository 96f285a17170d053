SELECT CAST(row_number() OVER (PARTITION BY cluster_id ORDER BY timestamp, filler, page_no, page_pos) AS BIGINT) AS cluster_event_no,
       cluster_id, timestamp, make_timestamp((timestamp // 1000) * 1000000) AS timestamp_dt,
       cluster_state, cluster_status_flag, cluster_min_workers, cluster_max_workers,
       current_num_workers, target_num_workers
FROM (
  SELECT cluster_id, timestamp, page_no, page_pos, 0 AS filler, type AS cluster_state, type <> 'TERMINATING' AS cluster_status_flag,
         coalesce(last_min, 0) AS cluster_min_workers, coalesce(last_max, 0) AS cluster_max_workers,
         current_num_workers, target_num_workers
  FROM timeline_scan
  UNION ALL
  SELECT cluster_id, unnest(generate_series(last_term + 3600000, timestamp - 1, 3600000)) AS timestamp, page_no, page_pos,
         1 AS filler, 'TERMINATED', false, coalesce(last_min, 0), coalesce(last_max, 0), 0, 0
  FROM timeline_scan
  WHERE type = 'RUNNING' AND prev_edge = 'TERMINATING' AND last_term + 3600000 < timestamp
)
