"""A job with many runs and many clusters, all made up: every pair is there, and no single task holds them all."""

from pyspark.sql import functions as F

from fleetcost.operators import links
from fleetcost.schemas import RUN_COLUMNS


def test_pairs_of_a_busy_job_are_spread_over_tasks(spark):
    clusters = spark.range(41).selectExpr("concat('c', id) AS cluster_id", "'name' AS cluster_name")
    bridge = clusters.selectExpr("cluster_id", "if(cluster_id = 'c40', 'quiet', 'busy') AS job_id")
    jobs = spark.createDataFrame([("busy",), ("quiet",)], "job_id string").select("job_id", *[F.lit("x").alias(c) for c in links.JOB_SLOT_COLUMNS])
    known = {"run_id": F.col("id"), "job_id": F.expr("if(id < 30, 'busy', 'quiet')")}
    runs = spark.range(33).select(*[known.get(c, F.lit(0)).alias(c) for c in RUN_COLUMNS])
    found = links.runs_by_bridge(clusters, bridge, jobs, runs, part=5).select("cluster_id", "run_id", F.spark_partition_id().alias("task")).collect()
    want = [(f"c{c}", r) for c in range(40) for r in range(30)] + [("c40", r) for r in range(30, 33)]
    assert sorted((f.cluster_id, f.run_id) for f in found) == sorted(want)
    assert len({f.task for f in found if f.cluster_id != "c40"}) > 3
