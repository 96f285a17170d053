-- with: intervals, runs
SELECT u.cluster_id, u.up_ms / 3600000 AS up_hours, coalesce(b.busy_ms, 0) / 3600000 AS busy_hours,
       (u.up_ms - coalesce(b.busy_ms, 0)) / 3600000 AS idle_hours
FROM (SELECT cluster_id, sum(coalesce(up_to, (SELECT max(timestamp) FROM raw_cluster_events)) - up_from) AS up_ms
      FROM intervals GROUP BY 1) u
LEFT JOIN (
  SELECT cluster_id, sum(CASE WHEN ups > 0 AND rs > 0 THEN coalesce(nxt, ts) - ts ELSE 0 END) AS busy_ms
  FROM (
    SELECT cluster_id, ts,
           sum(du) OVER (PARTITION BY cluster_id ORDER BY ts, du, dr ROWS UNBOUNDED PRECEDING) AS ups,
           sum(dr) OVER (PARTITION BY cluster_id ORDER BY ts, du, dr ROWS UNBOUNDED PRECEDING) AS rs,
           lead(ts) OVER (PARTITION BY cluster_id ORDER BY ts, du, dr) AS nxt
    FROM (
      SELECT cluster_id, up_from AS ts, 1 AS du, 0 AS dr FROM intervals
      UNION ALL
      SELECT cluster_id, coalesce(up_to, (SELECT max(timestamp) FROM raw_cluster_events)), -1, 0 FROM intervals
      UNION ALL
      SELECT job_cluster_id, job_start_time, 0, 1 FROM runs
        WHERE job_cluster_id IN (SELECT cluster_id FROM intervals) AND (job_end_time IS NULL OR job_end_time > job_start_time)
      UNION ALL
      SELECT job_cluster_id, job_end_time, 0, -1 FROM runs
        WHERE job_cluster_id IN (SELECT cluster_id FROM intervals) AND job_end_time > job_start_time))
  GROUP BY 1) b USING (cluster_id)
