SELECT *,
  row_number() OVER w AS real_no,
  last_value(own_min IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_min,
  last_value(own_max IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_max,
  first_value(CASE WHEN own_min > 0 THEN own_min END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_min,
  first_value(CASE WHEN own_max > 0 THEN own_max END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_max,
  last_value(CASE WHEN type IN ('RUNNING', 'TERMINATING') THEN type END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_edge,
  last_value(CASE WHEN type = 'TERMINATING' THEN timestamp END IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_term
FROM timeline_events
WINDOW w AS (PARTITION BY cluster_id ORDER BY timestamp, page_no, page_pos)
