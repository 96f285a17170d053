"""Jobs: the curated job table, jobs recovered from runs, classes and setting history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import epoch_ms_to_utc, null_if_empty
from fleetcost.functions.cron import WEEKDAY_NAMES, describe_schedule, schedule_slots
from fleetcost.functions.scan import ordered_scan
from fleetcost.schemas import JOB_COLUMNS
from fleetcost.sources.landed import first_per_key

# Bucket width for ordered scans over listing times.
LISTING_BUCKET_MS = 86_400_000


def normalize_jobs(latest: DataFrame) -> DataFrame:
    """The curated jobs table from the latest snapshot of each listed job.

    Creator, pinned cluster, pause status and cron are NULL when absent or empty.
    The schedule slots are those of ``schedule_slots``; the description is
    English text, NULL when unscheduled.
    """
    quartz = null_if_empty(F.col("settings.schedule.quartz_cron_expression"))
    day, hour, minute = schedule_slots(quartz)
    return latest.select(
        F.col("job_id").cast("string").alias("job_id"),
        F.col("settings.name").alias("job_name"),
        null_if_empty(F.col("settings.existing_cluster_id")).alias("existing_cluster_id"),
        F.col("created_time").alias("job_created_time"),
        null_if_empty(F.col("creator_user_name")).alias("job_creator_user_name"),
        null_if_empty(F.col("settings.schedule.pause_status")).alias("pause_status"),
        quartz.alias("quartz_cron_expression"),
        describe_schedule(quartz).alias("schedule_desc"),
        day.alias("schedule_day_of_week"),
        hour.alias("schedule_hour_of_day"),
        minute.alias("schedule_min_of_hour"),
    )


def infer_jobs(latest_runs: DataFrame, listed_job_ids: DataFrame) -> DataFrame:
    """Jobs missing from the listing (such as one-off submitted runs), from their earliest run."""
    unknown = latest_runs.join(listed_job_ids.select("job_id"), "job_id", "left_anti")
    first = first_per_key(unknown, ["job_id"], [F.col("start_time"), F.col("run_id")])
    started = epoch_ms_to_utc("start_time")
    return first.select(
        F.col("job_id").cast("string").alias("job_id"),
        F.col("run_name").alias("job_name"),
        F.col("cluster_spec.existing_cluster_id").alias("existing_cluster_id"),
        F.col("start_time").alias("job_created_time"),
        F.col("creator_user_name").alias("job_creator_user_name"),
        F.lit(None).cast("string").alias("pause_status"),
        F.lit(None).cast("string").alias("quartz_cron_expression"),
        # Not date_format, which would convert from the session's time zone.
        started.cast("string").alias("schedule_desc"),
        F.element_at(F.array(*map(F.lit, WEEKDAY_NAMES)), F.dayofweek(started.cast("date"))).alias("schedule_day_of_week"),
        F.hour(started).alias("schedule_hour_of_day"),
        F.minute(started).alias("schedule_min_of_hour"),
    )


def jobs_table(listed: DataFrame, inferred: DataFrame) -> DataFrame:
    extra = inferred.join(listed.select("job_id"), "job_id", "left_anti")
    return listed.select(*JOB_COLUMNS).unionByName(extra.select(*JOB_COLUMNS))


def schedule_slot_rows(latest: DataFrame) -> DataFrame:
    """One row per distinct cron text of the latest job snapshots, with its slots."""
    crons = latest.select(F.col("settings.schedule.quartz_cron_expression").alias("quartz_cron_expression")).distinct()
    day, hour, minute = schedule_slots(null_if_empty(F.col("quartz_cron_expression")))
    return crons.select(
        "quartz_cron_expression",
        day.alias("schedule_day_of_week"),
        hour.alias("schedule_hour_of_day"),
        minute.alias("schedule_min_of_hour"),
    )


def describe_schedules(latest: DataFrame) -> DataFrame:
    """Each listed job's cron text with its English description."""
    quartz = null_if_empty(F.col("settings.schedule.quartz_cron_expression"))
    return latest.select(
        F.col("job_id").cast("string").alias("job_id"),
        F.col("settings.name").alias("job_name"),
        quartz.alias("quartz_cron_expression"),
        describe_schedule(quartz).alias("schedule_desc"),
    )


def job_class() -> F.Column:
    s = F.col("settings")
    return (
        F.when(s["spark_python_task"].isNotNull() & s["schedule"].isNotNull(), F.lit("python"))
        .when(s["existing_cluster_id"].isNotNull() & (s["existing_cluster_id"] != ""), F.lit("pinned"))
        .when(s["new_cluster"].isNotNull() & (s["new_cluster"] != ""), F.lit("new_cluster"))
    )


def classify_jobs(latest: DataFrame) -> DataFrame:
    """Scheduled Python jobs, jobs pinned to a cluster, and jobs that start their own cluster.

    The first rule that holds wins; jobs matching none are dropped.
    """
    return (
        latest.select("job_id", F.col("settings.name").alias("job_name"), job_class().alias("job_class"))
        .where(F.col("job_class").isNotNull())
    )


def jobs_per_cluster(latest: DataFrame) -> DataFrame:
    """Job ids pinned to each cluster, in the listing order of their latest snapshot."""
    pinned = F.col("settings.existing_cluster_id")
    return (
        latest.where(pinned.isNotNull() & (pinned != ""))
        .groupBy(pinned.alias("cluster_id"))
        .agg(F.array_sort(F.collect_list(F.struct("page_no", "page_pos", "job_id"))).alias("_jobs"))
        .select("cluster_id", F.transform("_jobs", lambda j: j["job_id"]).alias("job_ids"))
    )


# Settings whose edits are tracked, with the field that holds each.
TRACKED_SETTINGS = [
    ("name", "settings.name"),
    ("existing_cluster_id", "settings.existing_cluster_id"),
    ("quartz_cron_expression", "settings.schedule.quartz_cron_expression"),
    ("pause_status", "settings.schedule.pause_status"),
]


def job_setting_changes(raw_jobs: DataFrame, bucket_ms: int = LISTING_BUCKET_MS) -> DataFrame:
    """Edits between consecutive listings of each job, one row per changed field."""
    snapshots = raw_jobs.select(
        "job_id", "fetched_at", *[F.col(path).alias(name) for name, path in TRACKED_SETTINGS]
    ).distinct()
    state = F.struct(F.col("fetched_at"), *[F.col(name) for name, _ in TRACKED_SETTINGS])
    scanned = ordered_scan(
        snapshots, ["job_id"], F.floor(F.unix_millis("fetched_at") / F.lit(bucket_ms)), [F.col("fetched_at")],
        last_befores=[("_prev", state)],
    ).where(F.col("_prev").isNotNull())
    changes = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            F.col("_prev")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name, _ in TRACKED_SETTINGS
    ])
    return (
        scanned.select("job_id", F.col("_prev.fetched_at").alias("seen_before"),
                       F.col("fetched_at").alias("seen_after"), F.inline(changes))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select("job_id", "field", "old_value", "new_value", "seen_before", "seen_after")
    )
