"""Loads into stored tables: listings, runs (full, incremental, resumable), timeline, prices.

Stored layout (below one ``TableStore`` root):

    clusters_listed       snapshot   latest listing row per cluster (+ fetched_at)
    clusters_inferred     batches    recovered job clusters, appended only when absent
    jobs_listed           snapshot   latest listing row per job (+ fetched_at)
    jobs_inferred         batches    recovered jobs, appended only when absent
    jobs_run_finished     batches    finished run snapshots; a newer one supersedes on read
    jobs_run_open         snapshot   runs whose newest snapshot is still running
    run_events            snapshot   start/stop events of recovered clusters
    cluster_events        snapshot   the cluster timeline
    sku_price             snapshot   validated price list (quarantine beside it)
    cluster_jobs          snapshot   the cluster/job bridge
    cost_analysis         snapshot   bucketed priced runs

Every load computes all of its anti joins against what is stored before it
appends, each append is one committed batch, and a batch id that has already
committed is skipped, so running a load twice, replaying it or resuming it
after a failure leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.operators import audit, clusters as clusters_ops, cost, jobs as jobs_ops, runs as runs_ops
from fleetcost.operators import timeline as timeline_ops
from fleetcost.plans.fleet import Fleet
from fleetcost.schemas import CLUSTER_COLUMNS, COST_ANALYSIS_COLUMNS, JOB_COLUMNS, PRICE_COLUMNS, RUN_COLUMNS
from fleetcost.session import new_store_path
from fleetcost.sources import landed
from fleetcost.sources.store import TableStore

RUN_STORE_COLUMNS = [*RUN_COLUMNS, *runs_ops.RUN_LINEAGE]


def _latest_by_fetch(df: DataFrame, key: str, fetched: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(fetched).desc_nulls_last())
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def _union_or(first: DataFrame | None, second: DataFrame | None) -> DataFrame | None:
    if first is None:
        return second
    if second is None:
        return first
    return first.unionByName(second)


class FleetStore:
    """Stored curated tables of one fleet warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "FleetStore":
        return cls(spark, new_store_path(spark, label))

    @classmethod
    def at(cls, spark: SparkSession, warehouse: str | None, label: str) -> "FleetStore":
        """The tables in folder ``warehouse``, or a new set of tables without one."""
        return cls(spark, warehouse) if warehouse else cls.fresh(spark, label)

    # -- readers -------------------------------------------------------------------
    def clusters(self) -> DataFrame | None:
        listed = self.store.read_snapshot("clusters_listed")
        inferred = self.store.read_batches("clusters_inferred")
        if listed is not None and inferred is not None:
            inferred = inferred.join(listed.select("cluster_id"), "cluster_id", "left_anti")
        parts = [p.select(*CLUSTER_COLUMNS) for p in (listed, inferred) if p is not None]
        return _union_or(*parts) if len(parts) == 2 else (parts[0] if parts else None)

    def jobs(self) -> DataFrame | None:
        listed = self.store.read_snapshot("jobs_listed")
        inferred = self.store.read_batches("jobs_inferred")
        if listed is not None and inferred is not None:
            inferred = inferred.join(listed.select("job_id"), "job_id", "left_anti")
        parts = [p.select(*JOB_COLUMNS) for p in (listed, inferred) if p is not None]
        return _union_or(*parts) if len(parts) == 2 else (parts[0] if parts else None)

    def stored_runs(self, exclude_batch: str | None = None) -> DataFrame | None:
        """All stored runs with lineage: the newest stored snapshot of each run.

        A run's snapshot is superseded, never edited: a later batch (or the open
        snapshot) holding a newer landing of the run wins on read.
        """
        finished = self.store.read_batches("jobs_run_finished", exclude=exclude_batch)
        opened = self.store.read_snapshot("jobs_run_open")
        both = _union_or(finished, opened)
        return None if both is None else _latest_by_fetch(both, "run_id", "_fetched_at")

    def clusters_for_runs(self) -> DataFrame | None:
        """Listed clusters plus clusters recovered from the newest stored snapshot of each run.

        Unlike the append-only ``clusters_inferred`` table this follows later
        snapshots, so reports over stored runs equal those over landed runs.
        """
        listed = self.store.read_snapshot("clusters_listed")
        runs = self.stored_runs()
        if listed is None or runs is None:
            return self.clusters()
        inferred = clusters_ops.infer_clusters(runs_ops.as_landed(runs), listed.select("cluster_id"))
        return clusters_ops.clusters_table(listed.select(*CLUSTER_COLUMNS), inferred)

    def jobs_run(self) -> DataFrame | None:
        runs = self.stored_runs()
        return None if runs is None else runs.select(*RUN_COLUMNS)

    # -- listings ------------------------------------------------------------------
    def load_clusters(self, raw_clusters: DataFrame) -> DataFrame:
        """Store the latest listing row per cluster; a later listing replaces an earlier row."""
        fleet = Fleet(self.spark, {"raw_clusters": raw_clusters})
        incoming = clusters_ops.normalize_clusters(fleet.latest_clusters, lineage=True)
        stored = self.store.read_snapshot("clusters_listed")
        merged = incoming if stored is None else _latest_by_fetch(stored.unionByName(incoming), "cluster_id", "fetched_at")
        return self.store.write_snapshot("clusters_listed", merged).select(*CLUSTER_COLUMNS)

    def load_jobs(self, raw_jobs: DataFrame) -> DataFrame:
        """Store the latest listing row per job, with its schedule slots and description."""
        fleet = Fleet(self.spark, {"raw_jobs": raw_jobs})
        incoming = jobs_ops.normalize_jobs(fleet.latest_jobs).join(
            fleet.latest_jobs.select(F.col("job_id").cast("string").alias("job_id"), "fetched_at"), "job_id"
        )
        stored = self.store.read_snapshot("jobs_listed")
        merged = incoming if stored is None else _latest_by_fetch(stored.unionByName(incoming), "job_id", "fetched_at")
        return self.store.write_snapshot("jobs_listed", merged).select(*JOB_COLUMNS)

    # -- runs ----------------------------------------------------------------------
    def load_runs(self, fleet: Fleet, batch_id: str | None = None) -> DataFrame:
        """Merge the fleet's landed run pages into the stored run, cluster, job and event tables.

        Only runs that are new, or landed again later than their stored snapshot,
        are written: finished ones as an appended batch, running ones into the
        open snapshot.  A run keeps its ``run_event_no``; new runs are numbered on
        from the stored maximum.
        """
        batch_id = batch_id or self.store.next_batch_id("jobs_run_finished")
        replay = self.store.has_batch("jobs_run_finished", batch_id)
        stored = self.stored_runs(exclude_batch=batch_id)
        opened = self.store.read_snapshot("jobs_run_open")

        incoming = fleet.run_rows
        if stored is None:
            newer = incoming.withColumn("_kept_no", F.lit(None).cast("bigint"))
            top = F.lit(0).cast("bigint")
        else:
            known = stored.select("run_id", F.col("_fetched_at").alias("_stored_at"), F.col("run_event_no").alias("_kept_no"))
            newer = incoming.join(known, "run_id", "left").where(
                F.col("_stored_at").isNull() | (F.col("_fetched_at") > F.col("_stored_at"))
            ).drop("_stored_at")
            top = stored.select(F.coalesce(F.max("run_event_no"), F.lit(0)).cast("bigint")).scalar()
        kept = newer.where(F.col("_kept_no").isNotNull()).withColumn("run_event_no", F.col("_kept_no"))
        fresh = runs_ops.number_runs(newer.where(F.col("_kept_no").isNull()).drop("_kept_no"), top + 1)
        merged = kept.select(*RUN_STORE_COLUMNS).unionByName(fresh.select(*RUN_STORE_COLUMNS))

        if not replay:
            self.store.append_batch("jobs_run_finished", batch_id, merged.where(~F.col("job_is_running")))
        still_open = merged.where(F.col("job_is_running"))
        if opened is not None:
            still_open = opened.select(*RUN_STORE_COLUMNS).join(merged.select("run_id"), "run_id", "left_anti").unionByName(still_open)
        self.store.write_snapshot("jobs_run_open", still_open)

        self.append_inferred(fleet, batch_id)
        self._rebuild_run_events()
        return self.jobs_run()

    def append_inferred(self, fleet: Fleet, batch_id: str) -> None:
        clusters = fleet.inferred_clusters
        stored = self.clusters()
        if stored is not None:
            clusters = clusters.join(stored.select("cluster_id"), "cluster_id", "left_anti")
        self.store.append_batch("clusters_inferred", batch_id, clusters.select(*CLUSTER_COLUMNS))
        jobs = fleet.inferred_jobs
        stored_jobs = self.jobs()
        if stored_jobs is not None:
            jobs = jobs.join(stored_jobs.select("job_id"), "job_id", "left_anti")
        self.store.append_batch("jobs_inferred", batch_id, jobs.select(*JOB_COLUMNS))

    def _rebuild_run_events(self) -> None:
        """Recompute the start/stop events of recovered clusters from all stored runs."""
        runs = self.stored_runs()
        inferred = self.store.read_batches("clusters_inferred")
        if runs is None or inferred is None:
            return
        spans = timeline_ops.run_spans(runs.select(
            F.col("job_cluster_id").alias("cluster_id"),
            F.col("job_start_time").alias("start_time"),
            F.coalesce(F.col("job_end_time"), F.lit(0)).alias("end_time"),
        ))
        self.store.write_snapshot("run_events", timeline_ops.events_from_spans(spans, inferred))

    def run_events(self) -> DataFrame | None:
        return self.store.read_snapshot("run_events")

    # -- other tables --------------------------------------------------------------
    def load_timeline(self, fleet: Fleet) -> DataFrame:
        """Rebuild the timeline of every known cluster from all landed events.

        Late events land in a later page; rebuilding from all pages places them
        in their cluster's order.
        """
        return self.store.write_snapshot("cluster_events", fleet.timeline)

    def load_prices(self, sku_prices: DataFrame) -> DataFrame:
        accepted, rejected = Fleet(self.spark, {"sku_prices": sku_prices})._validated_prices
        self.store.write_snapshot("sku_price_quarantine", rejected)
        return self.store.write_snapshot("sku_price", accepted).select(*PRICE_COLUMNS)

    def store_bridge(self, fleet: Fleet) -> DataFrame:
        return self.store.write_snapshot("cluster_jobs", fleet.bridge)

    def materialize_cost_analysis(self, fleet: Fleet) -> DataFrame:
        return self.store.write_snapshot("cost_analysis", fleet.bucketed.select(*COST_ANALYSIS_COLUMNS))

    def store_audit(self, tables: dict[str, DataFrame]) -> DataFrame:
        return self.store.write_snapshot("constraint_audit", audit.check_constraints(tables))


# -- named loads over a folder of landed tables ----------------------------------------
#
# ``warehouse`` is the folder of the stored tables.  Loads that are given the same folder
# build on each other's tables; without it, a load writes a set of tables of its own.


def load_clusters(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "load_clusters").load_clusters(fleet.raw("raw_clusters"))


def load_jobs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "load_jobs").load_jobs(fleet.raw("raw_jobs"))


def _listed_store(spark: SparkSession, fleet: Fleet, warehouse: str | None, label: str) -> FleetStore:
    store = FleetStore.at(spark, warehouse, label)
    store.load_clusters(fleet.raw("raw_clusters"))
    store.load_jobs(fleet.raw("raw_jobs"))
    return store


def load_job_runs(spark: SparkSession, data_dir: str, warehouse: str | None = None, tenant: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir, tenant=tenant)
    return _listed_store(spark, fleet, warehouse, "load_job_runs").load_runs(fleet)


def incremental_run_load(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                         since: dt.datetime | None = None) -> DataFrame:
    """Load runs landed before the instant ``since``, then the rest on top.

    Without an instant, the median landing instant is taken.
    """
    fleet = Fleet.from_dir(spark, data_dir)
    store = _listed_store(spark, fleet, warehouse, "incremental_run_load")
    raw_runs = fleet.raw("raw_runs")
    cut = F.lit(since) if since else raw_runs.select(F.percentile_approx("fetched_at", 0.5)).scalar()
    for part in (raw_runs.where(F.col("fetched_at") < cut), raw_runs.where(F.col("fetched_at") >= cut)):
        store.load_runs(Fleet(spark, {**fleet.tables, "raw_runs": part}))
    return store.jobs_run()


def load_cluster_timeline(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "load_cluster_timeline").load_timeline(fleet)


def load_sku_prices(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "load_sku_prices").load_prices(fleet.raw("sku_prices"))


def materialize_cost_analysis(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "cost_analysis").materialize_cost_analysis(fleet)


def sku_sizing_from_store(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Per-SKU peak demand read back from the stored cost_analysis table."""
    stored = materialize_cost_analysis(spark, data_dir, warehouse)
    return cost.sku_sizing(cost.demand_by_bucket(stored))


def check_constraints(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    tables = {
        "clusters": fleet.stored_clusters,
        "jobs": fleet.jobs,
        "jobs_run": fleet.run_rows.select(*[c for c in RUN_COLUMNS if c != "run_event_no"]),
        "cluster_events": fleet.timeline,
        "sku_price": fleet.prices,
        "cluster_jobs": fleet.bridge,
    }
    return FleetStore.at(spark, warehouse, "check_constraints").store_audit(tables)


def build_and_store_bridge(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    fleet = Fleet.from_dir(spark, data_dir)
    return FleetStore.at(spark, warehouse, "cluster_jobs").store_bridge(fleet)


def store_inferred_clusters(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the clusters that only run history tells of to the stored clusters; return those appended so far."""
    fleet = Fleet.from_dir(spark, data_dir)
    store = _listed_store(spark, fleet, warehouse, "infer_clusters")
    store.append_inferred(fleet, store.store.next_batch_id("clusters_inferred"))
    return store.store.read_batches("clusters_inferred")


def store_inferred_jobs(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the jobs that only run history tells of to the stored jobs; return those appended so far."""
    fleet = Fleet.from_dir(spark, data_dir)
    store = _listed_store(spark, fleet, warehouse, "infer_jobs")
    store.append_inferred(fleet, store.store.next_batch_id("jobs_inferred"))
    return store.store.read_batches("jobs_inferred")


def store_run_events(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store runs, and beside the timeline the start and stop events of clusters that only they tell of."""
    fleet = Fleet.from_dir(spark, data_dir)
    store = _listed_store(spark, fleet, warehouse, "run_events")
    store.load_runs(fleet)
    return store.run_events()


#: What identifies an element of each landed source, when it happened, and a detail worth searching for.
ELEMENT_COLUMNS = {
    "raw_clusters": ("cluster_id", "start_time", "azure_attributes.availability"),
    "raw_jobs": ("job_id", "created_time", "settings.schedule.quartz_cron_expression"),
    "raw_runs": ("run_id", "start_time", "state.state_message"),
    "raw_cluster_events": ("cluster_id", "timestamp", "details.reason.code"),
}


def ingest_api_pages(spark: SparkSession, pages: dict[str, str], warehouse: str | None = None, batch_id: str = "1") -> DataFrame:
    """Store landed API responses as raw tables, and list every element of them.

    ``pages`` gives the folder of JSON lines per raw table.  Damaged lines are set aside in
    ``landed.stored_rejects``.  Returns the element's source, page, id, time and a detail.
    """
    store = FleetStore.at(spark, warehouse, "api_pages").store
    found = []
    for name, path in pages.items():
        landed.store_pages(store, name, path, batch_id)
        key, time, detail = ELEMENT_COLUMNS[name]
        found.append(landed.stored_pages(store, name).select(
            F.lit(landed.ENVELOPE_FIELDS[name]).alias("source"), "page_no", F.col(key).cast("string").alias("id"),
            F.col(time).alias("event_time"), F.col(detail).alias("detail")))
    return reduce(DataFrame.union, found)
