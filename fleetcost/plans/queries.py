"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding ``<table>.parquet`` files
and returns a lazy DataFrame.  Parameters of the reports (tenant patterns,
lookup keys, bucket width) are keyword arguments with the documented defaults.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import audit, clusters as clusters_ops, cost, idle, jobs as jobs_ops, links, runs as runs_ops, schedules
from fleetcost.operators import timeline as timeline_ops
from fleetcost.functions.masking import replace_in_order, rules_in_order
from fleetcost.plans.fleet import Fleet
from fleetcost.schemas import CLUSTER_COLUMNS, EVENT_COLUMNS, JOB_COLUMNS, RUN_COLUMNS
from fleetcost.sources.landed import latest_snapshot

DEFAULT_TENANT_PATTERNS = ["tenant-orion", "tenant-vega", "tenant=lyra", "Tenant-", "none-such"]


def _fleet(spark: SparkSession, data_dir: str) -> Fleet:
    return Fleet.from_dir(spark, data_dir)


# -- clusters, jobs and runs --------------------------------------------------------

def clusters_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed clusters as the curated table (latest snapshot per cluster)."""
    return _fleet(spark, data_dir).listed_clusters.select(*CLUSTER_COLUMNS)


def infer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).inferred_clusters.select(*CLUSTER_COLUMNS)


def infer_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).inferred_jobs.select(*JOB_COLUMNS)


def synthesize_run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).run_events


def latest_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return f.latest_runs.select(*f.raw("raw_runs").columns)


def tenant_runs(spark: SparkSession, data_dir: str, pattern: str | None = "tenant-orion") -> DataFrame:
    return runs_ops.tenant_runs(_fleet(spark, data_dir).latest_runs, pattern)


def classify_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.classify_jobs(_fleet(spark, data_dir).latest_jobs)


def lookup_runs_by_job(spark: SparkSession, data_dir: str, job_id: int = 700000000000000) -> DataFrame:
    return runs_ops.lookup_runs_by_job(_fleet(spark, data_dir).raw("raw_runs"), job_id)


def lookup_cluster_by_name(spark: SparkSession, data_dir: str, name: str = "shared-analytics") -> DataFrame:
    return clusters_ops.lookup_cluster_by_name(_fleet(spark, data_dir).raw("raw_clusters"), name)


def describe_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.describe_schedules(_fleet(spark, data_dir).latest_jobs)


def schedule_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.schedule_slot_rows(_fleet(spark, data_dir).latest_jobs)


def mask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    clusters = f.latest_clusters.select("cluster_id", "cluster_name", "creator_user_name")
    return clusters_ops.mask_values(clusters, ["cluster_name", "creator_user_name"], f.raw("mask_rules"))


def unmask_values(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return clusters_ops.unmask_values(mask_values(spark, data_dir), ["cluster_name", "creator_user_name"], f.raw("mask_rules"))


def mask_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    runs = f.latest_runs.withColumn("_rules", rules_in_order(f.raw("mask_rules")))
    mask = lambda c: replace_in_order(c, F.col("_rules"))
    return runs.select(
        "run_id",
        mask(F.col("run_name")).alias("run_name"),
        mask(F.col("creator_user_name")).alias("creator_user_name"),
        mask(F.col("run_page_url")).alias("run_page_url"),
        mask(F.col("state.state_message")).alias("state_message"),
        F.transform(F.col(runs_ops.JAR_PARAMETERS), mask).alias("parameters"),
    )


def distinct_run_params(spark: SparkSession, data_dir: str, marker: str = "tenant") -> DataFrame:
    return runs_ops.distinct_run_params(_fleet(spark, data_dir).latest_runs, marker)


def runs_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return runs_ops.runs_in_progress(f.latest_runs, f.raw("raw_runs"))


def run_pulses(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.run_pulses(_fleet(spark, data_dir).run_rows)


def job_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.job_run_outcomes(_fleet(spark, data_dir).run_rows)


def runs_in_start_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs_ops.runs_in_start_order(_fleet(spark, data_dir).run_rows)


def job_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.job_setting_changes(_fleet(spark, data_dir).raw("raw_jobs"))


def jobs_per_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.jobs_per_cluster(_fleet(spark, data_dir).latest_jobs)


def count_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters_ops.count_clusters(_fleet(spark, data_dir).raw("raw_clusters"))


def schedule_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs = _fleet(spark, data_dir).jobs.where(F.col("quartz_cron_expression").isNotNull())
    return jobs.groupBy("schedule_day_of_week", "schedule_hour_of_day").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(F.col("pause_status") == "PAUSED").alias("paused_jobs"),
    )


# -- links and dashboard datasets ------------------------------------------------------

def build_cluster_job_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).bridge


def cluster_jobs_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.cluster_jobs_direct(f.clusters, f.jobs)


def cluster_jobs_bridged(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.cluster_jobs_bridged(f.clusters, f.bridge, f.jobs)


def cluster_events_named(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.cluster_events_named(f.stored_clusters, f.stretches)


def cluster_events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.cluster_events_enriched(f.stretches, f.stored_clusters)


def runs_by_pinned_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.runs_by_pinned_cluster(f.clusters, f.jobs, f.runs)


def runs_by_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.runs_by_bridge(f.clusters, f.bridge, f.jobs, f.runs)


def runs_by_actual_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).runs_by_actual_cluster.drop("cluster_source")


def runs_with_cluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.runs_with_cluster_events(f.runs_by_actual_cluster, f.size_changes)


def events_of_known_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return timeline_ops.events_of_known_clusters(f.raw("raw_cluster_events"), f.known_clusters)


def cluster_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return links.cluster_job_report(f.latest_clusters, f.latest_jobs, f.bridge, f.raw("mask_rules"))


# -- timeline and uptime ------------------------------------------------------------------

def cluster_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).timeline


def cluster_timeline_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).timeline_compat


def cluster_uptime_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).uptime_intervals


def cluster_daily_node_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).daily_node_hours


def cluster_uptime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    per_cluster = f.daily_node_hours.groupBy("cluster_id").agg(
        F.sum("up_hours").alias("up_hours"), F.sum("worker_hours").alias("worker_hours")
    )
    priced = per_cluster.join(f.stored_clusters.select("cluster_id", "node_type_id"), "cluster_id", "left").join(
        f.prices.select(F.col("sku").alias("node_type_id"), "hourly_price"), "node_type_id", "left"
    )
    return priced.where(F.col("up_hours") > 0).select(
        "cluster_id", "node_type_id", "up_hours", "worker_hours",
        (F.col("worker_hours") * F.col("hourly_price").cast("double")).alias("cost"),
    )


def cluster_autoscale_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the worker bounds of autoscaled clusters fit the sizes at which they ran."""
    f = _fleet(spark, data_dir)
    return timeline_ops.autoscale_fit(f.latest_clusters, f.uptime_rows)


def idle_cluster_time(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    intervals = f.uptime_intervals.checkpoint()
    return timeline_ops.idle_time(intervals, f.run_rows, f.end_of_events)


def missed_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each scheduled job did not start when its cron expression fired."""
    f = _fleet(spark, data_dir)
    return schedules.missed_runs(f.latest_jobs, f.latest_runs)


def autotermination_savings(spark: SparkSession, data_dir: str, waits: Sequence[int] = idle.WAIT_MINUTES) -> DataFrame:
    """What stopping idle clusters after so many minutes would have saved, per cluster and wait."""
    f = _fleet(spark, data_dir)
    return idle.autotermination_savings(f.usage_segments, f.stored_clusters, f.prices, waits)


def cluster_cost_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cluster's cost by its runs beside that of its uptime and of its idle time."""
    f = _fleet(spark, data_dir)
    return idle.cost_reconciliation(f.usage_segments, f.run_rows, f.run_costs, f.stored_clusters, f.prices)


# -- cost and sizing ------------------------------------------------------------------------

def priced_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fleet(spark, data_dir).run_costs


def cost_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_report(_fleet(spark, data_dir).priced, ["node_type_id"], per_worker=False)


def cost_by_sku_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_report(_fleet(spark, data_dir).priced, ["node_type_id"], per_worker=False, compat=True)


def cost_by_sku_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_report(_fleet(spark, data_dir).priced, ["node_type_id", "job_run_name"], per_worker=True)


def cost_by_sku_job_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_report(_fleet(spark, data_dir).priced, ["node_type_id", "job_run_name"], per_worker=True,
                            compat=True)


def analysis_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.analysis_bounds(_fleet(spark, data_dir).run_rows)


def bucket_runs(spark: SparkSession, data_dir: str, width: int = cost.DEFAULT_WIDTH_MINUTES) -> DataFrame:
    f = _fleet(spark, data_dir)
    return cost.bucket_runs(f.priced, cost.analysis_begin(f.run_rows), width)


def demand_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.demand_by_bucket(_fleet(spark, data_dir).bucketed)


def sku_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.sku_sizing(cost.demand_by_bucket(_fleet(spark, data_dir).bucketed))


def peak_concurrent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.peak_concurrent_runs(_fleet(spark, data_dir).priced)


def cost_by_job_day(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return cost.cost_by_job_day(f.run_costs, f.run_rows)


def cost_by_tenant(spark: SparkSession, data_dir: str,
                   patterns: Sequence[str | None] = tuple(DEFAULT_TENANT_PATTERNS)) -> DataFrame:
    f = _fleet(spark, data_dir)
    return cost.cost_by_tenant(f.run_costs, f.latest_runs, list(patterns))


def cost_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return cost.cost_by_creator(f.run_costs, f.latest_runs)


def cost_by_price_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.cost_by_price_plan(_fleet(spark, data_dir).priced)


def unpriced_node_types(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return cost.unpriced_node_types(f.run_rows, f.clusters, f.prices)


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.approx_runtime_quantiles(_fleet(spark, data_dir).priced)


def approx_daily_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.approx_daily_active_jobs(_fleet(spark, data_dir).latest_runs)


def forecast_sku_peak_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.forecast_peak_workers(cost.demand_by_bucket(_fleet(spark, data_dir).bucketed))


def sku_reservation_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reserving each VM type's steady worker floor would save."""
    f = _fleet(spark, data_dir)
    return cost.reservation_advice(f.priced, f.run_rows)


def job_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive failures per job, their cost and the time to recovery."""
    f = _fleet(spark, data_dir)
    return cost.failure_streaks(f.run_rows, f.run_costs)


def top_jobs_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.top_jobs_by_cost(cost_by_sku_job(spark, data_dir))


# -- audits ------------------------------------------------------------------------------------

RAW_KEYS = {"raw_clusters": "cluster_id", "raw_jobs": "job_id", "raw_runs": "run_id", "raw_cluster_events": "cluster_id"}


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fleet(spark, data_dir)
    return audit.landing_duplicates({name: f.raw(name) for name in RAW_KEYS}, RAW_KEYS)


def late_cluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.late_cluster_events(_fleet(spark, data_dir).raw("raw_cluster_events"))


# -- named SQL datasets ---------------------------------------------------------------------

def dataset_frames(fleet: Fleet) -> dict[str, DataFrame]:
    """The curated tables and dashboard datasets, by dataset name."""
    attributed = fleet.runs_by_actual_cluster
    return {
        "clusters": fleet.stored_clusters,
        "jobs": fleet.jobs,
        "jobs_run": fleet.runs,
        "cluster_events": timeline_ops.events_of(fleet.stored_stretches),
        "sku_price": fleet.prices,
        "cluster_jobs_direct": links.cluster_jobs_direct(fleet.stored_clusters, fleet.jobs),
        "cluster_events_named": links.cluster_events_named(fleet.stored_clusters, fleet.stored_stretches),
        "runs_by_pinned_cluster": links.runs_by_pinned_cluster(fleet.stored_clusters, fleet.jobs, fleet.runs),
        "runs_by_actual_cluster": attributed.drop("cluster_source"),
        "cluster_events_enriched": links.cluster_events_enriched(fleet.stored_stretches, fleet.stored_clusters),
        "runs_with_cluster_events": links.runs_with_cluster_events(attributed, fleet.size_changes),
    }


def register_views(fleet: Fleet, prefix: str = "fleet") -> list[str]:
    """Register every dataset as a session view named ``<prefix>_<dataset>``."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", prefix):
        raise ValueError("a view prefix may hold only letters, digits and underscores")
    names = []
    for name, df in dataset_frames(fleet).items():
        view = f"{prefix}_{name}"
        df.createOrReplaceTempView(view)
        names.append(view)
    return names


def register_datasets(spark: SparkSession, data_dir: str, prefix: str = "fleet") -> DataFrame:
    """Register the views of one prefix and report each view's row count."""
    views = register_views(_fleet(spark, data_dir), prefix)
    counts = [
        spark.table(view).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view_name"), "row_count"
        )
        for view in views
    ]
    return reduce(DataFrame.unionByName, counts)
