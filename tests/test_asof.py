"""The as-of lookup of a cluster's size at each run start, against a direct SQL statement."""

from fleetcost.plans import queries, reference_sql
from tests.frames import diff, duck_rows, duckdb_over, same_rows, spark_rows

SIZE_AT_START = """
SELECT a.run_id, (
  SELECT t.current_num_workers FROM timeline t
  WHERE t.cluster_id = a.cluster_id AND t.timestamp <= a.job_start_time
  ORDER BY t.timestamp DESC, t.cluster_event_no DESC LIMIT 1) AS current_num_workers
FROM (SELECT r.run_id, r.job_cluster_id AS cluster_id, r.job_start_time FROM runs r
      JOIN clusters c ON c.cluster_id = r.job_cluster_id
      WHERE r.job_id IN (SELECT CAST(job_id AS VARCHAR) FROM raw_jobs)
         OR r.job_id IN (SELECT CAST(job_id AS VARCHAR) FROM latest_runs)) a
"""


def test_size_at_run_start(spark, data_root):
    data = f"{data_root}/sf0.001"
    cols, got = spark_rows(queries.runs_with_cluster_events(spark, data), ["run_id", "current_num_workers"])
    sql = reference_sql.expand("-- with: timeline, runs, clusters\n" + SIZE_AT_START)
    want = duck_rows(duckdb_over(data), sql, cols)
    assert same_rows(got, want), diff(got, want)
