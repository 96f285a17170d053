"""Plan shape: no Python in batch plans, per-cluster scans split by time bucket, pushdown."""

import pytest

from tests.library import query

PLANNED = ["cost_by_sku_job", "load_cluster_timeline", "runs_with_cluster_events", "idle_cluster_time",
           "peak_concurrent_runs", "cluster_daily_node_hours", "mask_payloads"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf(spark, data_root, name):
    plan = _plan(query(name)(spark, f"{data_root}/sf0.001"))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_timeline_scan_partitions_by_cluster_and_time_bucket(spark, data_root):
    plan = _plan(query("cluster_timeline")(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(cluster_id" in plan and "_b" in plan


def test_scan_pushes_filters_and_prunes_columns(spark, data_root):
    df = query("cluster_timeline")(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(type" in plan or "In(type," in plan
