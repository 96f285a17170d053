SELECT 'raw_clusters' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, count(DISTINCT cluster_id) AS distinct_keys,
       count(DISTINCT page_no) FILTER (WHERE n > 1) AS repeated_pages
FROM (SELECT *, count(*) AS n FROM raw_clusters GROUP BY ALL)
UNION ALL
SELECT 'raw_jobs', sum(n), count(*), count(DISTINCT job_id), count(DISTINCT page_no) FILTER (WHERE n > 1)
FROM (SELECT *, count(*) AS n FROM raw_jobs GROUP BY ALL)
UNION ALL
SELECT 'raw_runs', sum(n), count(*), count(DISTINCT run_id), count(DISTINCT page_no) FILTER (WHERE n > 1)
FROM (SELECT *, count(*) AS n FROM raw_runs GROUP BY ALL)
UNION ALL
SELECT 'raw_cluster_events', sum(n), count(*), count(DISTINCT cluster_id), count(DISTINCT page_no) FILTER (WHERE n > 1)
FROM (SELECT *, count(*) AS n FROM raw_cluster_events GROUP BY ALL)
