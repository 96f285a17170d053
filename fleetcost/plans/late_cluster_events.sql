SELECT cluster_id, timestamp, type, page_no, page_pos, fetched_at, (seen - timestamp) / 60000 AS lateness_minutes FROM (
  SELECT e.*, (SELECT max(i.newest) FROM (SELECT cluster_id, fetched_at, max(timestamp) AS newest FROM raw_cluster_events GROUP BY 1, 2) i
               WHERE i.cluster_id = e.cluster_id AND i.fetched_at < e.fetched_at) AS seen
  FROM (SELECT DISTINCT cluster_id, timestamp, type, page_no, page_pos, fetched_at FROM raw_cluster_events) e)
WHERE seen > timestamp
