-- with: priced, runs
, marks AS (
  SELECT unnest(generate_series(epoch_ms(CAST(CAST(min(job_start_time_dt) AS DATE) AS TIMESTAMP)), epoch_ms(max(job_end_time_dt)), 900000)) AS mark
  FROM runs),
demand AS (
  SELECT t.node_type_id, m.mark, coalesce(sum(p.max_workers), 0) AS workers
  FROM (SELECT DISTINCT node_type_id FROM priced) t CROSS JOIN marks m
  LEFT JOIN priced p ON p.node_type_id = t.node_type_id AND p.job_start_time <= m.mark AND p.job_end_time > m.mark
  GROUP BY ALL),
floors AS (
  SELECT node_type_id, max(workers) AS floor_workers
  FROM (SELECT node_type_id, workers, count(*) OVER (PARTITION BY node_type_id) AS busy,
               count(*) OVER (PARTITION BY node_type_id ORDER BY workers DESC) AS reached FROM demand WHERE workers > 0)
  WHERE reached >= 0.9 * busy GROUP BY node_type_id),
used AS (
  SELECT node_type_id, avg(CAST(workers > 0 AS INTEGER)) AS busy_share, coalesce(any_value(floor_workers), 0) AS floor_workers,
         avg(least(workers, coalesce(floor_workers, 0))) AS used
  FROM demand LEFT JOIN floors USING (node_type_id) GROUP BY node_type_id)
SELECT node_type_id, busy_share, CAST(floor_workers AS BIGINT) AS floor_workers,
       8760 * (used * CAST(hourly_price AS DOUBLE) - floor_workers * CAST(hourly_price_reserved_1_year AS DOUBLE)) AS saving_1_year,
       26280 * (used * CAST(hourly_price AS DOUBLE) - floor_workers * CAST(hourly_price_reserved_3_year AS DOUBLE)) AS saving_3_year
FROM used JOIN prices ON sku = node_type_id
