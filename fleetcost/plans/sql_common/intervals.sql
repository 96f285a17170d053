SELECT cluster_id, CAST((bno + 1) // 2 AS INTEGER) AS interval_no,
       max(CASE WHEN starts THEN timestamp END) AS up_from,
       max(CASE WHEN NOT starts THEN timestamp END) AS up_to,
       (coalesce(max(CASE WHEN NOT starts THEN timestamp END), (SELECT max(timestamp) FROM raw_cluster_events))
        - max(CASE WHEN starts THEN timestamp END)) / 60000 AS up_minutes
FROM (
  SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY cluster_event_no) AS bno
  FROM (
    SELECT *, cluster_state <> 'TERMINATING' AND NOT was_up AS starts, cluster_state = 'TERMINATING' AND was_up AS ends
    FROM (
      SELECT *, coalesce(lag(cluster_state <> 'TERMINATING') OVER (PARTITION BY cluster_id ORDER BY cluster_event_no), false) AS was_up
      FROM timeline WHERE cluster_state <> 'TERMINATED'))
  WHERE starts OR ends)
GROUP BY cluster_id, (bno + 1) // 2
