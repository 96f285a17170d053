"""Spark session settings and the shared folder that stored tables live in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC wall clock for every *_dt column, adaptive
# execution for runtime join selection, partition coalescing and skew splits.
# Broadcast joins are chosen at run time from measured sizes only: plan-time
# estimates of derived tables (after explode, unions, windows) are not reliable.
DEFAULT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # A union reporting its children's hash partitioning can meet a reused
    # exchange in a sort-merge join with mismatched partition counts ("Can't zip
    # RDDs with unequal numbers of partitions"); keep unions unpartitioned.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "fleetcost", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_plan_safety(spark: SparkSession) -> None:
    """Turn off the union partitioning shortcut that breaks plans reusing exchanges."""
    if spark.conf.get("spark.sql.unionOutputPartitioning", "true") != "false":
        spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and stored tables.

    This is ``spark.checkpoint.dir`` when the session names one.  Only when it is
    unset does the library pick a folder of its own, below the SQL warehouse
    folder, and register it as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    folder = f"{warehouse}/_fleetcost_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_store_path(spark: SparkSession, label: str) -> str:
    """A folder of its own, below the shared root, for one run of a load."""
    return f"{shared_root(spark)}/fleetcost/{label}-{uuid.uuid4().hex[:12]}"
