"""The curated fleet model over one set of landed tables.

``Fleet`` builds every curated table lazily, as DataFrames that share their
upstream plans: the latest snapshots, the listed and recovered clusters and
jobs, the run table, the validated price list, the cluster timeline and the
cluster/job bridge.  Nothing is collected; each query is one Spark plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators import clusters as clusters_ops
from fleetcost.operators import cost as cost_ops
from fleetcost.operators import idle as idle_ops
from fleetcost.operators import jobs as jobs_ops
from fleetcost.operators import links as links_ops
from fleetcost.operators import runs as runs_ops
from fleetcost.operators import timeline as timeline_ops
from fleetcost.schemas import RAW_DDL
from fleetcost.session import apply_plan_safety, shared_root
from fleetcost.sources.landed import latest_snapshot, read_table
from fleetcost.sources.prices import validate_prices
from fleetcost.sources.store import stored_copy


class Fleet:
    """Curated tables derived from landed ``raw_*`` tables, the price list and the masking rules."""

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], tenant: str | None = None):
        self.spark = spark
        self.tables = tables
        self.tenant = tenant
        apply_plan_safety(spark)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, tenant: str | None = None) -> "Fleet":
        """Landed tables stored as ``<data_dir>/<table>.parquet``."""
        return cls(spark, {name: read_table(spark, data_dir, name) for name in RAW_DDL}, tenant)

    def raw(self, name: str) -> DataFrame:
        return self.tables[name]

    # -- latest snapshots --------------------------------------------------------
    @cached_property
    def latest_clusters(self) -> DataFrame:
        return latest_snapshot(self.raw("raw_clusters"), ["cluster_id"])

    @cached_property
    def latest_jobs(self) -> DataFrame:
        return latest_snapshot(self.raw("raw_jobs"), ["job_id"])

    @cached_property
    def latest_runs(self) -> DataFrame:
        """Latest snapshot per run, restricted to the tenant when one is set."""
        latest = latest_snapshot(self.raw("raw_runs"), ["run_id"])
        return latest.where(runs_ops.has_tenant(self.tenant)) if self.tenant else latest

    # -- clusters and jobs -------------------------------------------------------
    @cached_property
    def listed_clusters(self) -> DataFrame:
        return clusters_ops.normalize_clusters(self.latest_clusters)

    @cached_property
    def inferred_clusters(self) -> DataFrame:
        return clusters_ops.infer_clusters(self.latest_runs, self.raw("raw_clusters").select("cluster_id"))

    @cached_property
    def clusters(self) -> DataFrame:
        return clusters_ops.clusters_table(self.listed_clusters, self.inferred_clusters)

    @cached_property
    def stored_clusters(self) -> DataFrame:
        """All clusters written once, for reports that need them in more than one place: recovering some takes the snapshots of all runs."""
        return stored_copy(self.clusters, "clusters")

    @cached_property
    def known_clusters(self) -> DataFrame:
        return self.stored_clusters.select("cluster_id")

    @cached_property
    def listed_jobs(self) -> DataFrame:
        return jobs_ops.normalize_jobs(self.latest_jobs)

    @cached_property
    def inferred_jobs(self) -> DataFrame:
        return jobs_ops.infer_jobs(self.latest_runs, self.raw("raw_jobs").select("job_id"))

    @cached_property
    def jobs(self) -> DataFrame:
        return jobs_ops.jobs_table(self.listed_jobs, self.inferred_jobs)

    # -- runs --------------------------------------------------------------------
    @cached_property
    def run_rows(self) -> DataFrame:
        """Curated run columns without ``run_event_no``, plus landing lineage."""
        return runs_ops.normalize_runs(self.latest_runs)

    @cached_property
    def runs(self) -> DataFrame:
        """The jobs_run table."""
        return runs_ops.curated_runs(runs_ops.number_by_place(self.run_rows))

    # -- prices and costs --------------------------------------------------------
    @cached_property
    def _validated_prices(self) -> tuple[DataFrame, DataFrame]:
        return validate_prices(self.raw("sku_prices"))

    @property
    def prices(self) -> DataFrame:
        return self._validated_prices[0]

    @property
    def price_rejects(self) -> DataFrame:
        return self._validated_prices[1]

    @cached_property
    def priced(self) -> DataFrame:
        return cost_ops.priced_runs(self.run_rows, self.clusters, self.prices)

    @cached_property
    def run_costs(self) -> DataFrame:
        return cost_ops.run_costs(self.priced)

    @cached_property
    def bucketed(self) -> DataFrame:
        return cost_ops.bucket_runs(self.priced, cost_ops.analysis_begin(self.run_rows))

    # -- timeline ----------------------------------------------------------------
    @cached_property
    def timeline(self) -> DataFrame:
        return timeline_ops.events_of(self.stretches)

    @cached_property
    def stretches(self) -> DataFrame:
        """The timeline with its filler rows described, not written out."""
        return timeline_ops.timeline_stretches(self.raw("raw_cluster_events"), self.known_clusters)

    @cached_property
    def timeline_compat(self) -> DataFrame:
        return timeline_ops.cluster_timeline_compat(self.raw("raw_cluster_events"), self.known_clusters)

    @cached_property
    def run_events(self) -> DataFrame:
        return timeline_ops.synthesize_run_events(self.latest_runs, self.inferred_clusters)

    @cached_property
    def end_of_events(self) -> Column:
        """The greatest event time of all landed events, as a scalar subquery."""
        return self.raw("raw_cluster_events").select(F.max("timestamp")).scalar()

    @cached_property
    def stored_stretches(self) -> DataFrame:
        """The described timeline written once to the shared folder, for reports that read it in more than one branch."""
        return stored_copy(self.stretches, "timeline")

    @cached_property
    def size_changes(self) -> DataFrame:
        """Timeline rows at which a cluster's size may change: all but the repeated fillers."""
        return timeline_ops.events_of(self.stored_stretches, most_fillers=1)

    @cached_property
    def uptime_rows(self) -> DataFrame:
        real = timeline_ops.events_of(self.stretches, "_b", most_fillers=0)
        return stored_copy(timeline_ops.uptime_rows(real, self.end_of_events), "uptime")

    @cached_property
    def uptime_intervals(self) -> DataFrame:
        return timeline_ops.uptime_intervals(self.uptime_rows, self.end_of_events)

    @cached_property
    def daily_node_hours(self) -> DataFrame:
        return timeline_ops.daily_node_hours(self.uptime_rows)

    @cached_property
    def usage_segments(self) -> DataFrame:
        """Uptime in spans of one size, busy or idle, stored once for the reports that read it twice."""
        shared_root(self.spark)
        return idle_ops.usage_segments(self.uptime_rows, self.run_rows, self.end_of_events).checkpoint()

    # -- links -------------------------------------------------------------------
    @cached_property
    def bridge(self) -> DataFrame:
        return links_ops.build_cluster_job_bridge(self.latest_clusters, self.latest_jobs)

    @cached_property
    def runs_by_actual_cluster(self) -> DataFrame:
        return links_ops.runs_by_actual_cluster(self.stored_clusters, self.runs, self.jobs)
