-- with: timeline_scan
SELECT CAST(real_no AS BIGINT) AS cluster_event_no, cluster_id, timestamp, make_timestamp((timestamp // 1000) * 1000000) AS timestamp_dt,
       type AS cluster_state, true AS cluster_status_flag,
       coalesce(CASE WHEN own_min <> 0 THEN own_min END, first_min, 0) AS cluster_min_workers,
       coalesce(CASE WHEN own_max <> 0 THEN own_max END, first_max, 0) AS cluster_max_workers,
       current_num_workers, target_num_workers
FROM timeline_scan
UNION ALL
SELECT CAST(real_no + k - 1 AS BIGINT), cluster_id, last_term + k * 3600000,
       make_timestamp(((last_term + k * 3600000) // 1000) * 1000000), 'TERMINATED', false,
       coalesce(CASE WHEN own_min <> 0 THEN own_min END, first_min, 0),
       coalesce(CASE WHEN own_max <> 0 THEN own_max END, first_max, 0), 0, 0
FROM (SELECT *, unnest(generate_series(1, CAST((timestamp - 1 - last_term) // 3600000 AS BIGINT))) AS k
      FROM timeline_scan WHERE type = 'RUNNING' AND last_term IS NOT NULL AND last_term + 3600000 < timestamp)
