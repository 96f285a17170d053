"""One lasting warehouse of all curated tables that every refresh finds again and extends.

Beside the curated tables, the warehouse keeps what later pages can still change: the latest snapshot
of each cluster, job and run, and the events that make up timelines.  A refresh merges newly landed
rows into these and rebuilds the curated tables from them, so pages that were landed long ago are
never read again, and the tables equal those of one load of everything landed so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators.timeline import TIMELINE_TYPES
from fleetcost.plans.fleet import Fleet
from fleetcost.schemas import CLUSTER_COLUMNS, COST_ANALYSIS_COLUMNS, JOB_COLUMNS, PRICE_COLUMNS
from fleetcost.session import new_store_path
from fleetcost.sources.landed import latest_snapshot
from fleetcost.sources.store import TableStore, passing_copies

#: The curated tables and how the fleet model gives them.
TABLES = {
    "clusters": lambda f: f.stored_clusters.select(*CLUSTER_COLUMNS),
    "jobs": lambda f: f.jobs.select(*JOB_COLUMNS),
    "jobs_run": lambda f: f.runs,
    "cluster_events": lambda f: f.timeline,
    "cluster_jobs": lambda f: f.bridge,
    "sku_price": lambda f: f.prices.select(*PRICE_COLUMNS),
    "cost_analysis": lambda f: f.bucketed.select(*COST_ANALYSIS_COLUMNS),
}
_KEYS = {"raw_clusters": "cluster_id", "raw_jobs": "job_id", "raw_runs": "run_id"}


class Warehouse:
    """The curated tables in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def table(self, name: str) -> DataFrame | None:
        """A curated table, or None before the first refresh."""
        return self.store.current(name)

    def _merged(self, name: str, landed: DataFrame) -> DataFrame:
        """Newly landed rows together with what the warehouse keeps of earlier ones."""
        kept = self.store.current(f"latest_{name}")
        rows = landed if kept is None else kept.unionByName(landed)
        if name in _KEYS:
            return latest_snapshot(rows, [_KEYS[name]])
        return rows.where(F.col("type").isin(*TIMELINE_TYPES)).distinct() if name == "raw_cluster_events" else landed

    def refresh(self, landed: dict[str, DataFrame]) -> None:
        """Merge newly landed rows of the raw tables and a whole price list into the warehouse.

        Landing rows again changes nothing.  After a failure, refresh again with the same rows.
        """
        with passing_copies(self.spark):
            state = {name: self.store.replace(f"latest_{name}", self._merged(name, df)) for name, df in landed.items()}
            fleet = Fleet(self.spark, state)
            for name, build in TABLES.items():
                self.store.replace(name, build(fleet))


def refresh_warehouse(spark: SparkSession, data_dir: str, warehouse: str | None = None,
                      since: dt.datetime = dt.datetime(2026, 5, 10, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Refresh a warehouse with what landed before ``since``, then with the rest, and count each table's rows after both."""
    root = warehouse or new_store_path(spark, "warehouse")
    landed = Fleet.from_dir(spark, data_dir).tables
    early = F.col("fetched_at") < F.lit(since)
    names = [*_KEYS, "raw_cluster_events"]
    counts = []
    for part in (early, ~early):
        house = Warehouse(spark, root)
        house.refresh({"sku_prices": landed["sku_prices"]} | {name: landed[name].where(part) for name in names})
        counts.append({name: house.table(name).count() for name in TABLES})
    return spark.createDataFrame([(name, counts[0][name], counts[1][name]) for name in TABLES], "table_name string, rows_first bigint, rows_second bigint")
