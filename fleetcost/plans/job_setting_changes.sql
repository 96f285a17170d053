SELECT job_id, field, old_value, new_value, seen_before, seen_after FROM (
  SELECT job_id, lag(fetched_at) OVER w AS seen_before, fetched_at AS seen_after,
         unnest([
           {'field': 'name', 'old_value': lag(name) OVER w, 'new_value': name},
           {'field': 'existing_cluster_id', 'old_value': lag(existing_cluster_id) OVER w, 'new_value': existing_cluster_id},
           {'field': 'quartz_cron_expression', 'old_value': lag(quartz_cron_expression) OVER w, 'new_value': quartz_cron_expression},
           {'field': 'pause_status', 'old_value': lag(pause_status) OVER w, 'new_value': pause_status}], recursive := true),
         row_number() OVER w AS rn
  FROM (SELECT DISTINCT job_id, fetched_at, settings.name AS name, settings.existing_cluster_id AS existing_cluster_id,
               settings.schedule.quartz_cron_expression AS quartz_cron_expression, settings.schedule.pause_status AS pause_status
        FROM raw_jobs)
  WINDOW w AS (PARTITION BY job_id ORDER BY fetched_at))
WHERE rn > 1 AND old_value IS DISTINCT FROM new_value
