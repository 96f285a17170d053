"""Each query with reference SQL returns the rows that SQL computes in DuckDB."""

import pytest

from fleetcost.plans import reference_sql
from tests.frames import diff, duck_rows, duckdb_over, same_rows, spark_rows
from tests.library import query

# Streamed queries are exercised with their landing setup elsewhere.
BATCH = sorted(n for n in reference_sql.load_all() if not n.startswith("stream_"))
# The data set with nulls, repeated rows and repeated keys, on the queries most
# exposed to them.
ODD = ["infer_clusters", "infer_jobs", "load_clusters", "load_cluster_timeline", "cluster_timeline_compat",
       "cost_by_sku_job", "bucket_runs", "peak_concurrent_runs", "late_cluster_events", "job_setting_changes",
       "mask_values", "unmask_values", "landing_duplicates", "build_cluster_job_bridge", "cost_by_tenant",
       "synthesize_run_events", "events_of_known_clusters", "jobs_per_cluster", "unpriced_node_types"]


def _check(spark, data_dir, name):
    cols, got = spark_rows(query(name)(spark, data_dir))
    want = duck_rows(duckdb_over(data_dir), reference_sql.load(name), cols)
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)
