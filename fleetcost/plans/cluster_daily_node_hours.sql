-- with: timeline
SELECT cluster_id, CAST(to_timestamp(d * 86400) AS DATE) AS day,
       sum(least(seg_to, (d + 1) * 86400000) - greatest(seg_from, d * 86400000)) / 3600000 AS up_hours,
       sum((least(seg_to, (d + 1) * 86400000) - greatest(seg_from, d * 86400000)) * workers) / 3600000 AS worker_hours
FROM (
  SELECT cluster_id, seg_from, seg_to, workers,
         unnest(generate_series(seg_from // 86400000, (seg_to - 1) // 86400000)) AS d
  FROM (
    SELECT cluster_id, timestamp AS seg_from, current_num_workers AS workers, cluster_state,
           coalesce(lead(timestamp) OVER (PARTITION BY cluster_id ORDER BY cluster_event_no),
                    (SELECT max(timestamp) FROM raw_cluster_events)) AS seg_to
    FROM timeline WHERE cluster_state <> 'TERMINATED')
  WHERE cluster_state <> 'TERMINATING' AND seg_to > seg_from)
GROUP BY cluster_id, d
HAVING sum(least(seg_to, (d + 1) * 86400000) - greatest(seg_from, d * 86400000)) > 0
