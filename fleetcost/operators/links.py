"""Links between clusters, jobs, runs and events, and the dashboard datasets over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.scan import ordered_scan
from fleetcost.operators.jobs import job_class
from fleetcost.operators.clusters import mask_values
from fleetcost.operators.timeline import events_of
from fleetcost.schemas import CLUSTER_COLUMNS, JOB_COLUMNS, RUN_COLUMNS
from fleetcost.sources.store import stored_copy

#: Runs, or links, of one job that are paired in one place.
LINK_PART = 1000
JOB_SLOT_COLUMNS = ["job_name", "pause_status", "schedule_day_of_week", "schedule_hour_of_day", "schedule_min_of_hour"]


def build_cluster_job_bridge(latest_clusters: DataFrame, latest_jobs: DataFrame) -> DataFrame:
    """Cluster/job pairs: a tagged job cluster to its tagged job, any other cluster to its pinned jobs."""
    tag = F.col("default_tags.JobId")
    tagged = latest_clusters.where(tag.isNotNull()).select("cluster_id", tag.alias("job_id"))
    untagged = latest_clusters.where(tag.isNull()).select("cluster_id")
    pinned = latest_jobs.select(
        F.col("settings.existing_cluster_id").alias("cluster_id"), F.col("job_id").cast("string").alias("job_id")
    ).where(F.col("cluster_id").isNotNull())
    return tagged.unionByName(untagged.join(pinned, "cluster_id")).distinct()


def cluster_jobs_direct(clusters: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every cluster with each job pinned to it, all columns of both."""
    return clusters.join(jobs, clusters["cluster_id"] == jobs["existing_cluster_id"]).select(
        *[clusters[c] for c in CLUSTER_COLUMNS], *[jobs[c] for c in JOB_COLUMNS]
    )


def cluster_jobs_bridged(clusters: DataFrame, bridge: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every bridged pair with both ends known, all columns of both."""
    return (
        bridge.join(clusters, "cluster_id").join(jobs, "job_id")
        .select(*CLUSTER_COLUMNS, *JOB_COLUMNS)
    )


def cluster_events_named(clusters: DataFrame, stretches: DataFrame) -> DataFrame:
    """Every timeline row with its cluster's name, joined before the filler rows are written out."""
    return events_of(stretches.join(clusters.select("cluster_id", "cluster_name"), "cluster_id"), "cluster_name")


def cluster_events_enriched(stretches: DataFrame, clusters: DataFrame) -> DataFrame:
    """Every timeline row with its cluster's name, type and bounds, joined before the filler rows are written out."""
    info = ["cluster_name", "node_type_id", "autotermination_minutes", "cluster_source", "min_workers", "max_workers"]
    return events_of(stretches.join(clusters.select("cluster_id", *info), "cluster_id", "left"), *info)


def runs_by_pinned_cluster(clusters: DataFrame, jobs: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run attributed to the cluster its job is pinned to."""
    pinned = clusters.select("cluster_id", "cluster_name").join(
        jobs.select(F.col("existing_cluster_id").alias("cluster_id"), "job_id", *JOB_SLOT_COLUMNS), "cluster_id"
    )
    return runs.join(pinned, "job_id").select("cluster_id", "cluster_name", *JOB_SLOT_COLUMNS, *RUN_COLUMNS)


def runs_by_bridge(clusters: DataFrame, bridge: DataFrame, jobs: DataFrame, runs: DataFrame, part: int = LINK_PART) -> DataFrame:
    """Each run once per cluster bridged to its job.

    A busy job has many runs and many clusters, and the result holds every pair of them.  Its runs
    and its links are each dealt into parts of about ``part`` rows, and every two parts meet by themselves.
    """
    linked = stored_copy(
        bridge.join(clusters.select("cluster_id", "cluster_name"), "cluster_id").join(jobs.select("job_id", *JOB_SLOT_COLUMNS), "job_id"),
        "links",
    )
    rows = lambda df, out: df.groupBy("job_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(part)).alias(out))
    # Only jobs with more than one part: at most one for every ``part`` runs or links.
    busy = F.broadcast(rows(runs, "_run_parts").join(rows(linked, "_link_parts"), "job_id").where("_run_parts > 1 or _link_parts > 1"))
    tasks = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        parts = lambda side: F.coalesce(F.col(f"{side}_parts"), F.lit(1))
        return (
            df.join(busy, "job_id", "left")
            .withColumn(own, F.pmod(F.xxhash64(key), parts(own)))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), parts(other) - 1)))
            # A given number of partitions is kept: merged by their size, which says nothing of the pairs, few tasks would be left.
            .repartition(tasks, "job_id", "_run", "_link")
        )

    return dealt(runs, "run_id", "_run", "_link").join(
        dealt(linked, "cluster_id", "_link", "_run").hint("merge"), ["job_id", "_run", "_link"]
    ).select("cluster_id", "cluster_name", *JOB_SLOT_COLUMNS, *RUN_COLUMNS)


def runs_by_actual_cluster(clusters: DataFrame, runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each run attributed to the cluster it ran on, with node type, bounds and job schedule."""
    cluster_info = clusters.select(
        F.col("cluster_id").alias("job_cluster_id"), "cluster_name", "node_type_id", "min_workers",
        "max_workers", "cluster_source",
    )
    return (
        runs.join(cluster_info, "job_cluster_id")
        .join(jobs.select("job_id", *JOB_SLOT_COLUMNS), "job_id")
        .select(
            F.col("job_cluster_id").alias("cluster_id"), "cluster_name", "node_type_id", "min_workers",
            "max_workers", *JOB_SLOT_COLUMNS, *RUN_COLUMNS, "cluster_source",
        )
    )


def _actual_columns() -> list[str]:
    return ["cluster_id", "cluster_name", "node_type_id", "min_workers", "max_workers", *JOB_SLOT_COLUMNS, *RUN_COLUMNS]


def runs_with_cluster_events(attributed: DataFrame, events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Each attributed run with its cluster's worker count at the run's start.

    An as-of lookup: run starts and timeline rows of a cluster are merged in time
    order and each run takes the last timeline value at or before it (timeline
    rows sort before runs at equal times; the greatest event number wins).  The
    merge is an ordered scan split into time buckets, so a busy shared cluster
    is not one task, and no run is paired with more than its own event.  Runs take
    all their columns along, so they are derived and shuffled once.
    """
    timeline = events.select(
        "cluster_id", F.col("timestamp").alias("_ts"), F.lit(0).alias("_side"),
        F.col("cluster_event_no").alias("_tie"), F.col("current_num_workers").alias("_workers"),
    )
    starts = attributed.select(
        "cluster_id", F.col("job_start_time").alias("_ts"), F.lit(1).alias("_side"), F.col("run_id").alias("_tie"),
        F.struct(*_actual_columns(), "cluster_source").alias("_run"),
    )
    stamped = ordered_scan(
        timeline.unionByName(starts, allowMissingColumns=True), ["cluster_id"], F.floor(F.col("_ts") / F.lit(bucket_ms)),
        [F.col("_ts"), F.col("_side"), F.col("_tie")],
        lasts=[("current_num_workers", F.when(F.col("_side") == 0, F.struct(F.col("_workers").alias("w"))))],
    )
    return stamped.where(F.col("_side") == 1).select("_run.*", F.col("current_num_workers.w").alias("current_num_workers"))


def cluster_job_report(latest_clusters: DataFrame, latest_jobs: DataFrame, bridge: DataFrame,
                       rules: DataFrame) -> DataFrame:
    """Each cluster with its linked jobs, schedules and link problems, names masked.

    Pairs whose job is unlisted or belongs to a job class are reported; a
    cluster left without such a pair gets one 'jobless' row.
    """
    autoscale = F.col("autoscale")
    clusters = latest_clusters.select(
        "cluster_id", "cluster_name", "state", "driver_node_type_id",
        F.coalesce(F.col("num_workers"), autoscale["min_workers"]).alias("min_workers"),
        F.coalesce(F.col("num_workers"), autoscale["max_workers"]).alias("max_workers"),
        "autotermination_minutes",
        F.col("default_tags.JobId").isNotNull().alias("_tagged"),
    )
    jobs = latest_jobs.select(
        F.col("job_id").cast("string").alias("job_id"),
        F.col("creator_user_name").alias("job_creator"),
        F.col("settings.schedule.pause_status").alias("_pause"),
        F.col("settings.schedule.quartz_cron_expression").alias("_cron"),
        F.col("settings.schedule").isNotNull().alias("_scheduled"),
        F.col("settings.name").alias("job_name"),
        job_class().alias("_class"),
        F.lit(True).alias("_listed"),
    )
    pairs = (
        bridge.join(jobs, "job_id", "left")
        .where(F.col("_listed").isNull() | F.col("_class").isNotNull())
    )
    linked = clusters.join(pairs, "cluster_id", "left")
    unscheduled_pinned = (F.col("_class") == "pinned") & ~F.col("_scheduled")
    na = lambda c: F.when(unscheduled_pinned, F.lit("NA")).otherwise(F.col(c))
    status = (
        F.when(F.col("job_id").isNull(), F.lit("jobless"))
        .when(F.col("_listed").isNull(), F.lit("unknown_job"))
        .otherwise(F.lit("linked"))
    )
    kind = (
        F.when(F.col("_listed").isNull(), F.lit(None).cast("string"))
        .when(F.col("_tagged"), F.lit("Job"))
        .when(F.col("_scheduled"), F.lit("UI"))  # an untagged cluster is only linked to jobs pinned to it
    )
    report = linked.select(
        "cluster_id", "cluster_name", "state", "driver_node_type_id", "min_workers", "max_workers",
        "autotermination_minutes", "job_id",
        na("job_creator").alias("job_creator"),
        na("_pause").alias("pause_status"),
        na("_cron").alias("schedule_text"),
        kind.alias("job_kind"),
        "job_name",
        status.alias("link_status"),
    )
    return mask_values(report, ["cluster_name", "job_creator", "job_name"], rules)
