"""Constraint audit and job report on small rows made up for the test."""

from pyspark.sql import functions as F

from fleetcost.operators import audit, links
from fleetcost.schemas import MASK_RULES_DDL, RAW_CLUSTERS_DDL, RAW_JOBS_DDL
from tests.test_golden import _cluster, _job


def _table(spark, name, *rows):
    """Rows given as dicts; columns that they leave out are null."""
    columns = list(dict.fromkeys([*audit.PRIMARY_KEYS[name], *audit.WIDTHS[name]]))
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


def test_every_broken_rule_is_reported(spark):
    run = {"run_id": "1", "job_id": "7", "job_cluster_id": "a"}
    tables = {
        "clusters": _table(spark, "clusters", {"cluster_id": "a"}, {"cluster_id": "a"}, {"cluster_id": None, "cluster_source": "123456"}),
        "jobs": _table(spark, "jobs", {"job_id": "7", "job_name": "n" * 101, "pause_status": "p" * 21}),
        "jobs_run": _table(spark, "jobs_run", run, run | {"run_id": "2", "job_id": "8"}, run | {"run_id": "3", "job_cluster_id": None}),
        "cluster_events": _table(spark, "cluster_events", {"cluster_id": "b", "cluster_event_no": "1"}),
        "sku_price": _table(spark, "sku_price", {"sku": "s" * 20}),
        "cluster_jobs": _table(spark, "cluster_jobs", {"cluster_id": "a", "job_id": "7"}),
    }
    got = sorted(map(tuple, audit.check_constraints(tables).collect()))
    assert got == [
        ("cluster_events", "foreign_key", "cluster_id", "b|1"),
        ("clusters", "primary_key", "cluster_id", ""), ("clusters", "primary_key", "cluster_id", "a"),
        ("clusters", "primary_key", "cluster_id", "a"), ("clusters", "width", "cluster_source", ""),
        ("jobs", "width", "job_name", "7"), ("jobs", "width", "pause_status", "7"),
        ("jobs_run", "foreign_key", "job_id", "2"),
    ]


def test_job_report_tells_linked_unknown_and_jobless(spark):
    clusters = spark.createDataFrame([_cluster("known", "1"), _cluster("unknown", "9"), _cluster("none")], RAW_CLUSTERS_DDL)
    jobs = spark.createDataFrame([_job(1, pinned="x", cron="0 0 9 * * ?")], RAW_JOBS_DDL)
    report = links.cluster_job_report(clusters, jobs, links.build_cluster_job_bridge(clusters, jobs),
                                      spark.createDataFrame([(1, "known", "masked")], MASK_RULES_DDL))
    rows = report.select("cluster_id", "cluster_name", "job_id", "job_kind", "link_status").orderBy(F.col("cluster_id")).collect()
    assert [tuple(r) for r in rows] == [
        ("known", "masked", "1", "Job", "linked"), ("none", "none", None, None, "jobless"), ("unknown", "unknown", "9", None, "unknown_job")]
