SELECT DISTINCT cluster_id, timestamp, type, page_no, page_pos,
       CASE WHEN type IN ('RUNNING', 'RESIZING') THEN coalesce(details.current_num_workers, 0) ELSE 0 END AS current_num_workers,
       CASE WHEN type IN ('RUNNING', 'RESIZING') THEN coalesce(details.target_num_workers, 0) ELSE 0 END AS target_num_workers,
       CASE WHEN type = 'RESIZING' THEN details.cluster_size.autoscale.min_workers END AS own_min,
       CASE WHEN type = 'RESIZING' THEN details.cluster_size.autoscale.max_workers END AS own_max
FROM raw_cluster_events
WHERE type IN ('RUNNING', 'RESIZING', 'TERMINATING') AND cluster_id IN (SELECT cluster_id FROM clusters)
