"""Data-quality audits: key and width constraints, landing duplicates, late events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import join_key_values
from fleetcost.functions.scan import ordered_scan
from fleetcost.sources.store import stored_copy

# Column widths (characters) of the curated tables, per table.
ID_WIDTH = 30
WIDTHS = {
    "clusters": {
        "cluster_id": 30, "cluster_name": 50, "cluster_source": 5, "creator_user_name": 50,
        "node_type_id": 20, "driver_node_type_id": 20, "runtime_engine": 15, "state": 15,
        "spark_version": 50,
    },
    "jobs": {
        "job_id": 30, "job_name": 100, "existing_cluster_id": 30, "job_creator_user_name": 50,
        "pause_status": 20, "quartz_cron_expression": 50, "schedule_desc": 100,
        "schedule_day_of_week": 10,
    },
    "jobs_run": {
        "job_id": 30, "job_run_name": 100, "job_cluster_id": 30, "job_result_state": 50,
        "job_life_cycle_state": 50, "job_state_message": 400, "job_run_page_url": 200,
        "job_run_type": 20,
    },
    "cluster_events": {"cluster_id": 30, "cluster_state": 16},
    "sku_price": {"sku": 20, "series": 20, "os": 20, "region": 20},
    "cluster_jobs": {"cluster_id": 30, "job_id": 30},
}
PRIMARY_KEYS = {
    "clusters": ["cluster_id"],
    "jobs": ["job_id"],
    "jobs_run": ["run_id"],
    "cluster_events": ["cluster_id", "cluster_event_no"],
    "sku_price": ["sku"],
    "cluster_jobs": ["cluster_id", "job_id"],
}
# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("jobs_run", "job_id", "jobs", "job_id"),
    ("jobs_run", "job_cluster_id", "clusters", "cluster_id"),
    ("cluster_events", "cluster_id", "clusters", "cluster_id"),
    ("cluster_jobs", "cluster_id", "clusters", "cluster_id"),
    ("cluster_jobs", "job_id", "jobs", "job_id"),
]


def _violation(df: DataFrame, table: str, rule: str, column: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), column.alias("column_name"),
        join_key_values(*PRIMARY_KEYS[table]).alias("key_value"),
    )


def _audited(table: str) -> list[str]:
    """The columns of a table that any rule reads."""
    links = [column for child, column, _, _ in FOREIGN_KEYS if child == table]
    return list(dict.fromkeys([*PRIMARY_KEYS[table], *links, *WIDTHS[table]]))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and broken rule: duplicate or NULL primary keys, dangling
    foreign keys and over-wide text columns.

    Each table is written down once with the columns that rules read, so no rule
    derives it again.  Rows with a broken key are reported from the key's count.
    """
    tables = {name: stored_copy(tables[name].select(*_audited(name)), f"audit-{name}") for name in PRIMARY_KEYS}
    found = []
    for table, key in PRIMARY_KEYS.items():
        missing = reduce(Column.__or__, [F.col(k).isNull() for k in key])
        broken = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(missing | (F.col("_n") > 1))
        each = broken.select(*key, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))))
        found.append(_violation(each, table, "primary_key", F.lit(",".join(key))))
        too_wide = [F.when(F.length(F.col(c).cast("string")) > width, F.lit(c)) for c, width in WIDTHS[table].items()]
        wide = tables[table].select(*key, F.explode(F.array_compact(F.array(*too_wide))).alias("_column"))
        found.append(_violation(wide, table, "width", F.col("_column")))
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(parent_column).alias(column))
        dangling = tables[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        found.append(_violation(dangling, child, "foreign_key", F.lit(column)))
    return reduce(DataFrame.unionByName, found)


def landing_duplicates(raw: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Rows, distinct rows, distinct keys and pages holding exact copies, per landed table."""
    out = []
    for name, df in raw.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        out.append(copies.agg(
            F.lit(name).alias("table_name"),
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
            F.count_distinct(keys[name]).cast("bigint").alias("distinct_keys"),
            F.count_distinct(F.when(F.col("_n") > 1, F.col("page_no"))).cast("bigint").alias("repeated_pages"),
        ))
    return reduce(DataFrame.unionByName, out)


def late_cluster_events(raw_events: DataFrame, bucket_ms: int = 86_400_000) -> DataFrame:
    """Events that landed after a newer event of the same cluster had already landed.

    For each distinct row, the newest event time among rows of its cluster that
    landed strictly earlier is a running maximum over landing time, computed
    with a bucketed ordered scan per cluster.
    """
    rows = raw_events.select("cluster_id", "timestamp", "type", "page_no", "page_pos", "fetched_at").distinct()
    landed_us = F.unix_micros("fetched_at")
    by_landing = rows.withColumn("_landed", landed_us)
    # Rows of one landing instant must not see each other: scan the per-instant
    # maxima, then look up the maximum before each instant.
    instants = by_landing.groupBy("cluster_id", "_landed").agg(F.max("timestamp").alias("_newest"))
    carried = ordered_scan(
        instants, ["cluster_id"], F.floor(F.col("_landed") / F.lit(bucket_ms * 1000)), [F.col("_landed")],
        max_befores=[("_seen", F.col("_newest"))],
    ).select("cluster_id", "_landed", "_seen")
    return (
        by_landing.join(carried, ["cluster_id", "_landed"])
        .where(F.col("_seen") > F.col("timestamp"))
        .select(
            "cluster_id", "timestamp", "type", "page_no", "page_pos", "fetched_at",
            ((F.col("_seen") - F.col("timestamp")) / F.lit(60000.0)).alias("lateness_minutes"),
        )
    )
