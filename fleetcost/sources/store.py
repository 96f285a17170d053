"""A small Parquet table store with atomic versions and append batches.

Each table is a folder.  A *snapshot* table is rewritten as a new version
(``v=000001``, ``v=000002``, ...) and readers take the newest complete one, so a
reader never sees a half-written table and a job may read the version it
replaces.  An *append* table is a set of batch folders (``batch=<id>``); a batch
counts only once its write has committed, which makes a replayed or resumed
load idempotent.  Completion is Spark's ``_SUCCESS`` marker, so the store works
on any Hadoop file system the cluster uses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fleetcost.session import new_store_path

_VERSION = re.compile(r"^v=(\d+)$")
_BATCH = re.compile(r"^batch=(.+)$")


#: For each open ``passing_copies`` block, the folders that ``stored_copy`` wrote since it began.
_COPIES: list[list[str]] = []


@contextmanager
def passing_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the copies that ``stored_copy`` writes inside this block when it ends.

    Results that are used later must have been written to tables by then.
    """
    _COPIES.append([])
    try:
        yield
    finally:
        for path in _COPIES.pop():
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This freezes its rows, cuts the lineage so that a lost executor costs no recomputation,
    and gives the planner the real size, from which it chooses between a broadcast and a shuffle.
    """
    path = new_store_path(df.sparkSession, label)
    for made in _COPIES:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Stored tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def _children(self, path: str) -> list[str]:
        fs, jpath = self._fs(path)
        if not fs.exists(jpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]

    def _complete(self, path: str) -> bool:
        fs, _ = self._fs(path)
        return fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- snapshot tables -------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        found = []
        for child in self._children(self.path(name)):
            match = _VERSION.match(child)
            if match and self._complete(f"{self.path(name)}/{child}"):
                found.append(int(match.group(1)))
        return sorted(found)

    def write_snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the newest version of ``name`` and return it read back."""
        versions = self._versions(name)
        target = f"{self.path(name)}/v={(versions[-1] + 1 if versions else 1):06d}"
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.parquet(target)

    def read_snapshot(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v={versions[-1]:06d}")

    # -- lasting tables ----------------------------------------------------------
    def _slots(self, name: str) -> list[str]:
        """The complete copies of a lasting table, newest first."""
        found = [f"{self.path(name)}/{c}" for c in self._children(self.path(name)) if c.startswith("slot=")]
        written = {slot: self._fs(slot)[0].getFileStatus(self._fs(f"{slot}/_SUCCESS")[1]).getModificationTime() for slot in found if self._complete(slot)}
        return sorted(written, key=written.get, reverse=True)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as the lasting table ``name`` and return it read back.

        A lasting table has two places, and each write goes to the one that is not current.  So ``df`` may read the
        table it replaces, readers have until the write after the next one, a failed write leaves the current
        copy in force, and old copies never pile up.
        """
        current = self._slots(name)[:1]
        target = next(s for s in (f"{self.path(name)}/slot=a", f"{self.path(name)}/slot=b") if s not in current)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def current(self, name: str) -> DataFrame | None:
        """The lasting table ``name``, or None before its first write."""
        slots = self._slots(name)
        return self.spark.read.parquet(slots[0]) if slots else None

    # -- append tables ---------------------------------------------------------
    def batches(self, name: str) -> list[str]:
        found = []
        for child in self._children(self.path(name)):
            match = _BATCH.match(child)
            if match and self._complete(f"{self.path(name)}/{child}"):
                found.append(match.group(1))
        return sorted(found)

    def has_batch(self, name: str, batch_id: str) -> bool:
        return self._complete(f"{self.path(name)}/batch={batch_id}")

    def append_batch(self, name: str, batch_id: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> bool:
        """Write ``df`` as batch ``batch_id`` unless that batch already committed.

        Returns True when the batch was written now.  A batch whose earlier write
        failed part way has no ``_SUCCESS`` marker and is written again.
        """
        if self.has_batch(name, batch_id):
            return False
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.path(name)}/batch={batch_id}")
        return True

    def read_batches(self, name: str, schema: str | None = None,
                     exclude: str | None = None) -> DataFrame | None:
        ids = [b for b in self.batches(name) if b != exclude]
        if not ids:
            return None
        paths = [f"{self.path(name)}/batch={b}" for b in ids]
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def next_batch_id(self, name: str) -> str:
        numeric = [int(b) for b in self.batches(name) if b.isdigit()]
        return f"{(max(numeric) + 1 if numeric else 1):09d}"
