"""The hand-kept VM price list: validation into one trusted row per SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.schemas import PRICE_COLUMNS, SKU_PRICES_DDL


def read_price_csv(spark: SparkSession, path: str) -> DataFrame:
    """A price list kept as CSV with a header row, read with its declared schema."""
    return spark.read.schema(SKU_PRICES_DDL).option("header", True).csv(path)


def _trimmed(prices: DataFrame) -> DataFrame:
    return prices.withColumn("sku", F.regexp_replace("sku", r"^\s+|\s+$", "")).select(*PRICE_COLUMNS)


def validate_prices(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined) price rows.

    SKUs are trimmed of surrounding white space (case kept) and exact repeated
    rows count once.  A SKU left with rows that differ in any column is rejected:
    all of its rows go to the quarantine output and none to the accepted list.
    """
    distinct = _trimmed(prices).distinct()
    per_sku = distinct.groupBy("sku").agg(F.count(F.lit(1)).alias("_versions"))
    marked = distinct.join(per_sku, "sku")
    accepted = marked.where("_versions = 1").select(*PRICE_COLUMNS)
    rejected_skus = per_sku.where("_versions > 1").select("sku")
    quarantined = _trimmed(prices).join(rejected_skus, "sku", "left_semi").select(*PRICE_COLUMNS)
    return accepted, quarantined
