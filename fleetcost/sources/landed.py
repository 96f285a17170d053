"""Reading landed API pages and reducing them to the latest snapshot per key.

Landed tables are Parquet (one row per array element) or JSON Lines (one page
envelope per line).  Both are read with their declared nested schema, never by
inference, so nested schema pruning reaches the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcost.schemas import PAGE_COLUMNS, RAW_DDL, envelope_ddl
from fleetcost.sources.store import TableStore

# Array field that holds the elements in each API envelope.
ENVELOPE_FIELDS = {
    "raw_clusters": "clusters",
    "raw_jobs": "jobs",
    "raw_runs": "runs",
    "raw_cluster_events": "events",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_DDL[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _landed_pages(spark: SparkSession, path: str, envelope: str) -> DataFrame:
    """Landed lines parsed as ``envelope``, with the text of those that do not parse in ``_corrupt_record``."""
    parsed = F.from_json("value", f"{envelope}, _corrupt_record STRING",
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    return spark.read.text(path).where(F.trim("value") != "").select(parsed.alias("page")).select("page.*")


def read_landed_json(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Landed JSON pages (one envelope per line) as one row per array element.

    Each line holds the API's envelope plus ``page_no`` and ``fetched_at``.  An
    envelope without the array adds no rows.  ``page_pos`` is the element's
    position in its page.  Malformed lines are left out here and returned by
    ``landing_rejects``.
    """
    field = ENVELOPE_FIELDS[name]
    envelope = envelope_ddl(field, RAW_DDL[name])
    pages = _landed_pages(spark, path, envelope).where("_corrupt_record is null")
    exploded = pages.select(
        F.posexplode(F.col(field)).alias("page_pos", "element"), "page_no", "fetched_at"
    )
    element_cols = [c for c in exploded.schema["element"].dataType.fieldNames()]
    return exploded.select(
        *[F.col("element")[c].alias(c) for c in element_cols],
        "page_no", F.col("page_pos").cast("int").alias("page_pos"), "fetched_at",
    )


def landing_rejects(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of a landed JSON folder that do not parse as the declared envelope."""
    field = ENVELOPE_FIELDS[name]
    pages = _landed_pages(spark, path, envelope_ddl(field, RAW_DDL[name]))
    return pages.where(F.col("_corrupt_record").isNotNull()).select("_corrupt_record")


def store_pages(store: TableStore, name: str, path: str, batch_id: str) -> None:
    """Store the landed JSON pages below ``path`` as a batch of the raw table ``name``, and damaged lines beside it.

    Each line is parsed once.  Nothing of a damaged line becomes a row, even where its beginning is
    readable; the line is kept as it is, to be mended and landed again.  A batch that is stored already is left alone.
    """
    field = ENVELOPE_FIELDS[name]
    envelope = f"{envelope_ddl(field, RAW_DDL[name])}, _corrupt_record STRING"
    parsed = F.from_json("value", envelope, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    lines = store.spark.read.text(path).where(F.trim("value") != "").select("value", parsed.alias("page"))
    damaged = F.col("page._corrupt_record").isNotNull()
    found = lines.select(
        damaged.alias("damaged"), F.when(damaged, F.col("value")).alias("line"), "page.page_no", "page.fetched_at",
        F.posexplode_outer(F.when(~damaged, F.col(f"page.{field}"))).alias("page_pos", "element")).where("damaged or element is not null")
    names = [c for c in found.schema["element"].dataType.fieldNames()]
    store.append_batch(name, batch_id, found.select("damaged", "line", *[f"element.{c}" for c in names], "page_no", "page_pos", "fetched_at"), ("damaged",))


def _stored_lines(store: TableStore, name: str) -> DataFrame:
    paths = [f"{store.path(name)}/batch={b}" for b in store.batches(name)]
    reader = store.spark.read.schema(f"{RAW_DDL[name]}, line STRING, damaged BOOLEAN")
    return reader.option("basePath", store.path(name)).parquet(*paths)


def stored_pages(store: TableStore, name: str) -> DataFrame:
    """The raw table ``name``: one row per element of all stored pages."""
    return _stored_lines(store, name).where("not damaged").drop("line", "damaged", "batch")


def stored_rejects(store: TableStore, name: str) -> DataFrame:
    """The damaged lines of all stored pages, unchanged, as ``line``."""
    return _stored_lines(store, name).where("damaged").select("line")


def latest_snapshot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``fetched_at``.

    Ties (copies of one landing) are broken by page position, so the result is
    deterministic.  The filter on ``row_number() = 1`` lets Spark keep only the
    best row per key in each task before the shuffle, so a key repeated across
    many listings, or a page landed many times, never crowds one task.
    """
    w = Window.partitionBy(*keys).orderBy(
        F.col("fetched_at").desc(), F.col("page_no").desc(), F.col("page_pos").desc()
    )
    return df.withColumn("_latest", F.row_number().over(w)).where("_latest = 1").drop("_latest")


def latest_where(df: DataFrame, key: str, condition: Column) -> DataFrame:
    """The latest snapshots that meet ``condition``, without ranking the whole table.

    The condition is pushed to the scan to find the keys that ever met it; only their snapshots are ranked.
    """
    met = df.where(condition).select(key).distinct()
    return latest_snapshot(df.join(met, key, "left_semi"), [key]).where(condition)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per key: the first in ``order`` (which must break ties).

    As with ``latest_snapshot``, each task keeps only its best row per key before
    the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where("_first = 1").drop("_first")


def page_columns() -> list[str]:
    return [c.split(" ")[0] for c in PAGE_COLUMNS.split(", ")]
