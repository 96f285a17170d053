"""What idle clusters cost: one sweep over uptime, sizes and runs, and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import MS_PER_HOUR, MS_PER_MINUTE
from fleetcost.functions.scan import ordered_scan

WAIT_MINUTES = (10, 30, 60, 120)


def usage_segments(uptime_rows: DataFrame, runs: DataFrame, end_of_data: Column, bucket_ms: int = MS_PER_HOUR * 24) -> DataFrame:
    """Spans of each cluster's uptime with one worker count, and ``busy`` or not.

    Cluster events and the starts and ends of runs are put in one order of time per cluster.  What
    holds after each of them, until the next, is the state and size of the latest event and the
    number of runs begun but not ended.  Runs without an end stay open; those without a duration
    count for nothing.  ``stretch`` tells unbroken idle stretches of a cluster apart: between two of
    them the cluster was started again or a run began.
    """
    events = uptime_rows.select(
        "cluster_id", F.col("timestamp").alias("ts"), "cluster_event_no", F.lit(0).alias("d_run"),
        F.col("_is_up").alias("up"), F.col("current_num_workers").alias("workers"), F.col("_starts").cast("int").alias("starts"))
    real = runs.where(F.col("job_cluster_id").isNotNull() & (F.col("job_end_time").isNull() | (F.col("job_end_time") > F.col("job_start_time"))))
    edge = lambda column, step: F.struct(F.col(column).alias("ts"), F.lit(step).alias("d_run"))
    edges = real.select(F.col("job_cluster_id").alias("cluster_id"), F.inline(F.array(edge("job_start_time", 1), edge("job_end_time", -1)))).where(
        F.col("ts").isNotNull())
    # Rows that tie on all ordering columns are equal, so their order changes nothing.
    swept = ordered_scan(
        events.unionByName(edges, allowMissingColumns=True), ["cluster_id"], F.floor(F.col("ts") / bucket_ms),
        [F.col("ts"), F.col("cluster_event_no"), F.col("d_run")],
        sums=[("open_runs", F.col("d_run")), ("begun", F.greatest("d_run", F.lit(0))), ("interval", F.col("starts"))],
        lasts=[("is_up", F.col("up")), ("size", F.col("workers"))], leads=[("next_ts", F.col("ts"))],
        key_filter=uptime_rows.select("cluster_id").distinct())
    until = F.least(F.coalesce("next_ts", end_of_data), end_of_data)
    return swept.where(F.col("is_up") & (until > F.col("ts"))).select(
        "cluster_id", F.struct("interval", "begun").alias("stretch"), F.col("ts").alias("from_ms"), until.alias("to_ms"),
        F.col("size").alias("workers"), (F.col("open_runs") > 0).alias("busy"))


def _priced(per_cluster: DataFrame, clusters: DataFrame, prices: DataFrame) -> DataFrame:
    """``per_cluster`` with node type and hourly price, which is null for types without one."""
    price = prices.select(F.col("sku").alias("node_type_id"), F.col("hourly_price").cast("double").alias("hourly_price"))
    return per_cluster.join(clusters.select("cluster_id", "node_type_id"), "cluster_id").join(price, "node_type_id", "left")


def autotermination_savings(segments: DataFrame, clusters: DataFrame, prices: DataFrame, waits: Sequence[int] = WAIT_MINUTES) -> DataFrame:
    """What stopping each cluster once it was idle for so many minutes would have saved, per wait.

    An idle stretch longer than the wait would have ended with the wait; the time and the worker hours
    after that are saved.  ``segments`` is read twice.
    """
    idle = segments.where("not busy")
    stretches = idle.groupBy("cluster_id", "stretch").agg(F.min("from_ms").alias("begin"), F.max("to_ms").alias("end"))
    parts = segments.select("cluster_id", "from_ms", "to_ms", "workers", F.when(~F.col("busy"), F.col("stretch")).alias("stretch")).join(
        stretches, ["cluster_id", "stretch"], "left")

    def saved(wait: int) -> Column:
        stop = F.col("begin") + wait * MS_PER_MINUTE
        ms = F.when(F.col("end") > stop, F.greatest(F.col("to_ms") - F.greatest("from_ms", stop), F.lit(0)))
        first = (F.col("end") > stop) & (F.col("from_ms") == F.col("begin"))
        total = lambda x: F.coalesce(F.sum(x), F.lit(0))
        return F.struct(F.lit(wait).alias("wait_minutes"), F.count_if(first).alias("stops"), total(ms).alias("ms"), total(ms * F.col("workers")).alias("worker_ms"))

    per_wait = parts.groupBy("cluster_id").agg(F.array(*[saved(w) for w in waits]).alias("waits")).select("cluster_id", F.inline("waits"))
    return _priced(per_wait, clusters, prices).select(
        "cluster_id", "wait_minutes", "stops", (F.col("ms") / float(MS_PER_HOUR)).alias("saved_hours"),
        (F.col("worker_ms") / float(MS_PER_HOUR) * F.col("hourly_price")).alias("saved_cost"))


def cost_reconciliation(segments: DataFrame, runs: DataFrame, run_costs: DataFrame, clusters: DataFrame, prices: DataFrame) -> DataFrame:
    """Each used cluster's cost by its runs, by its uptime, and by the uptime without any run."""
    used = runs.where(F.col("job_cluster_id").isNotNull()).join(run_costs.select("run_id", "run_cost"), "run_id", "left").groupBy(
        F.col("job_cluster_id").alias("cluster_id")).agg(F.coalesce(F.sum("run_cost"), F.lit(0.0)).alias("run_total"))
    worker_ms = (F.col("to_ms") - F.col("from_ms")) * F.col("workers")
    up = segments.groupBy("cluster_id").agg(F.sum(worker_ms).alias("up_ms"), F.sum(F.when(F.col("busy"), 0).otherwise(worker_ms)).alias("idle_ms"))
    cost = lambda ms: F.col(ms) / float(MS_PER_HOUR) * F.col("hourly_price")
    return _priced(used.join(up, "cluster_id", "full"), clusters, prices).select(
        "cluster_id", "node_type_id", F.when(F.col("hourly_price").isNotNull(), F.coalesce("run_total", F.lit(0.0))).alias("run_cost"),
        cost("up_ms").alias("uptime_cost"), cost("idle_ms").alias("idle_cost"),
    ).withColumn("idle_exceeds_runs", F.col("idle_cost") > F.col("run_cost"))
