"""Clusters: the curated listing, clusters recovered from runs, lookups and masking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import cut_text
from fleetcost.functions.masking import whole_value_dictionary, reverse_dictionary
from fleetcost.schemas import CLUSTER_COLUMNS
from fleetcost.sources.landed import first_per_key, latest_where

# spark_version is stored in 50 characters: longer values keep 48 plus '..'.
VERSION_WIDTH, VERSION_KEEP = 50, 48


def normalize_clusters(latest: DataFrame, lineage: bool = False) -> DataFrame:
    """The curated clusters table from the latest listing snapshot of each cluster.

    Worker bounds come from ``autoscale`` when present (0 stays 0), else both
    equal ``num_workers``.  A missing bid price is -1, a missing engine the text
    'None', and a zero termination time NULL.
    """
    autoscale = F.col("autoscale")
    cols = [
        "cluster_id", "cluster_name", "cluster_source", "autotermination_minutes",
        "creator_user_name", "node_type_id", "driver_node_type_id",
        F.coalesce(F.col("azure_attributes.spot_bid_max_price"), F.lit(-1.0)).alias("spot_bid_max_price"),
        F.coalesce(F.col("runtime_engine"), F.lit("None")).alias("runtime_engine"),
        "state", "start_time",
        F.when(F.col("terminated_time") != 0, F.col("terminated_time")).alias("terminated_time"),
        cut_text("spark_version", VERSION_WIDTH, VERSION_KEEP).alias("spark_version"),
        F.when(autoscale.isNotNull(), autoscale["min_workers"]).otherwise(F.col("num_workers")).alias("min_workers"),
        F.when(autoscale.isNotNull(), autoscale["max_workers"]).otherwise(F.col("num_workers")).alias("max_workers"),
        F.lit(True).alias("existing_cluster"),
    ]
    if lineage:
        cols.append("fetched_at")
    return latest.select(*cols)


def infer_clusters(latest_runs: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Job clusters missing from the listing, recovered from the first run that carries their spec.

    For each run cluster id absent from ``listed_ids`` with at least one run
    holding a ``new_cluster`` spec, the earliest such run (least start, then
    least run id) supplies the row.
    """
    spec = F.col("cluster_spec.new_cluster")
    candidates = (
        latest_runs.where(spec.isNotNull() & F.col("cluster_instance.cluster_id").isNotNull())
        .select(
            F.col("cluster_instance.cluster_id").alias("cluster_id"),
            "run_id", "job_id", "creator_user_name", "start_time", "end_time",
            spec.alias("spec"),
        )
        .join(listed_ids.select("cluster_id"), "cluster_id", "left_anti")
    )
    first = first_per_key(candidates, ["cluster_id"], [F.col("start_time"), F.col("run_id")])
    workers_min = F.coalesce(F.col("spec.num_workers"), F.col("spec.autoscale.min_workers"))
    workers_max = F.coalesce(F.col("spec.num_workers"), F.col("spec.autoscale.max_workers"))
    return first.select(
        "cluster_id",
        F.concat(F.lit("job-"), F.col("job_id").cast("string"), F.lit("-run-"), F.col("run_id").cast("string")).alias("cluster_name"),
        F.lit("JOB").alias("cluster_source"),
        F.lit(0).alias("autotermination_minutes"),
        "creator_user_name",
        F.col("spec.node_type_id").alias("node_type_id"),
        F.col("spec.node_type_id").alias("driver_node_type_id"),
        F.lit(-1.0).alias("spot_bid_max_price"),
        F.lit("None").alias("runtime_engine"),
        F.lit(None).cast("string").alias("state"),
        "start_time",
        F.when(F.col("end_time") != 0, F.col("end_time")).alias("terminated_time"),
        cut_text(F.col("spec.spark_version"), VERSION_WIDTH, VERSION_KEEP).alias("spark_version"),
        workers_min.alias("min_workers"),
        workers_max.alias("max_workers"),
        F.lit(False).alias("existing_cluster"),
    )


def lookup_cluster_by_name(raw_clusters: DataFrame, name: str) -> DataFrame:
    """Listed clusters whose name equals ``name`` exactly."""
    return latest_where(raw_clusters, "cluster_id", F.col("cluster_name") == F.lit(name)).select(
        "cluster_id", "cluster_name", "state", "node_type_id"
    )


def count_clusters(raw_clusters: DataFrame) -> DataFrame:
    """Number of distinct listed cluster ids; repeated listings count once."""
    return raw_clusters.agg(F.count_distinct("cluster_id").alias("cluster_count"))


def _mask_column(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    d = dictionary.select(F.col("plain").alias("_plain"), F.col("masked").alias("_masked"))
    joined = df.join(d, df[column] == d["_plain"], "left")
    replaced = F.coalesce(F.when(F.col("_masked") != "", F.col("_masked")), F.col(column))
    return joined.withColumn(column, replaced).drop("_plain", "_masked")


def mask_values(df: DataFrame, columns: list[str], rules: DataFrame) -> DataFrame:
    """Replace whole values found in the dictionary (lowest ``ord`` per plain text).

    An empty replacement keeps the value; a replacement is not masked again.
    """
    dictionary = whole_value_dictionary(rules)
    for column in columns:
        df = _mask_column(df, column, dictionary)
    return df


def unmask_values(df: DataFrame, columns: list[str], rules: DataFrame) -> DataFrame:
    """Restore values equal to a non-empty masked text to the lowest-``ord`` plain text."""
    dictionary = reverse_dictionary(rules)
    for column in columns:
        d = dictionary.select(F.col("masked").alias("_masked"), F.col("plain").alias("_plain"))
        df = (
            df.join(d, df[column] == d["_masked"], "left")
            .withColumn(column, F.coalesce(F.col("_plain"), F.col(column)))
            .drop("_plain", "_masked")
        )
    return df


def clusters_table(listed: DataFrame, inferred: DataFrame) -> DataFrame:
    """Listed clusters plus recovered ones that the listing lacks."""
    extra = inferred.join(listed.select("cluster_id"), "cluster_id", "left_anti")
    return listed.select(*CLUSTER_COLUMNS).unionByName(extra.select(*CLUSTER_COLUMNS))
