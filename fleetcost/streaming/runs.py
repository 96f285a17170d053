"""Streaming run ingestion and the reports kept current from it.

Run pages arrive as files in a landing folder.  Each micro-batch is merged into
the stored tables by ``FleetStore.load_runs`` under the batch's epoch id, so a
batch replayed after a failure, or a query restarted from its checkpoint, does
not duplicate anything.  The reports are rebuilt from the stored runs after
each batch, so late and updated runs are counted by their latest snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetcost.operators import cost
from fleetcost.plans.fleet import Fleet
from fleetcost.plans.loads import FleetStore
from fleetcost.schemas import RAW_RUNS_DDL
from fleetcost.sources.landed import latest_snapshot
from fleetcost.sources.store import passing_copies, stored_copy


def read_run_pages(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Landed run pages (Parquet files) as a stream, oldest files first."""
    return (
        spark.readStream.schema(RAW_RUNS_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def ingest_runs(pages: DataFrame, store: FleetStore, static: dict[str, DataFrame], checkpoint: str,
                after_batch: Callable[[FleetStore], None] | None = None) -> StreamingQuery:
    """Start the ingest stream: each batch is loaded like one incremental run load.

    ``static`` holds the other landed tables (listing, jobs, prices) that the
    batch's runs are reconciled against.
    """
    def load(batch: DataFrame, epoch_id: int) -> None:
        # Loading reads the batch many times.  Written down, each time costs only the columns it needs.
        with passing_copies(store.spark):
            latest = stored_copy(latest_snapshot(batch, ["run_id"]), "landed-runs")
            store.load_runs(Fleet(store.spark, {**static, "raw_runs": latest}), batch_id=f"{epoch_id:09d}")
            if after_batch is not None:
                after_batch(store)

    return (
        pages.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _priced_from_store(store: FleetStore, prices: DataFrame) -> DataFrame:
    return cost.priced_runs(store.stored_runs(), store.clusters_for_runs(), prices)


def refresh_cost_by_sku(prices: DataFrame) -> Callable[[FleetStore], None]:
    """After-batch step that rebuilds the per-SKU cost report from the stored runs."""
    def refresh(store: FleetStore) -> None:
        report = cost.cost_report(_priced_from_store(store, prices), ["node_type_id"], per_worker=False)
        store.store.write_snapshot("cost_by_sku", report)
    return refresh


def refresh_demand_by_bucket(prices: DataFrame, width: int = cost.DEFAULT_WIDTH_MINUTES) -> Callable[[FleetStore], None]:
    """After-batch step that rebuilds per-SKU bucket demand from the stored runs.

    A run's bucket depends only on its own start (rounded up to the next
    multiple of the width after UTC midnight), never on the rest of the stream.
    """
    def refresh(store: FleetStore) -> None:
        priced = _priced_from_store(store, prices)
        demand = cost.demand_by_bucket(cost.bucket_runs_by_day(priced, width))
        store.store.write_snapshot("demand_by_bucket", demand)
    return refresh
