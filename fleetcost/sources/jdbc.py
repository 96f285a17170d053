"""Publishing curated tables to a relational database for business-intelligence tools."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                mode: str = "overwrite", partitions: int = 8) -> None:
    """Write each table to ``url`` under its own name.

    Rows are written by ``partitions`` tasks in parallel; the database, its
    driver class and credentials come from ``url`` and ``properties``.
    """
    for name, df in tables.items():
        df.repartition(partitions).write.jdbc(url, name, mode=mode, properties=properties or {})
