"""Job runs: the curated run table, tenant selection, lookups and run-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.columns import cut_text, epoch_ms_to_utc, ms_to_minutes
from fleetcost.functions.scan import global_positions
from fleetcost.schemas import RUN_COLUMNS
from fleetcost.sources.landed import latest_where

# job_state_message is stored in 400 characters: 400 or more keep 397 plus '..'.
MESSAGE_LONGEST_KEPT, MESSAGE_KEEP = 399, 397

# Lineage kept beside the curated columns while runs are loaded and merged.
RUN_LINEAGE = ["_fetched_at", "_page_no", "_page_pos", "_new_cluster", "_creator"]

JAR_PARAMETERS = "task.spark_jar_task.parameters"


def normalize_runs(latest: DataFrame) -> DataFrame:
    """Curated run rows (without ``run_event_no``) from the latest snapshot of each run.

    Durations become minutes, a zero end time NULL (the run is still running),
    times become UTC datetimes cut to whole seconds.
    """
    end = F.when(F.col("end_time") != 0, F.col("end_time"))
    return latest.select(
        F.col("job_id").cast("string").alias("job_id"),
        "run_id",
        F.col("run_name").alias("job_run_name"),
        F.col("cluster_instance.cluster_id").alias("job_cluster_id"),
        F.col("start_time").alias("job_start_time"),
        epoch_ms_to_utc("start_time").alias("job_start_time_dt"),
        end.alias("job_end_time"),
        epoch_ms_to_utc(end).alias("job_end_time_dt"),
        ms_to_minutes("execution_duration").alias("job_execution_duration"),
        ms_to_minutes("setup_duration").alias("job_setup_duration"),
        F.col("state.result_state").alias("job_result_state"),
        F.col("state.life_cycle_state").alias("job_life_cycle_state"),
        cut_text(F.coalesce(F.col("state.state_message"), F.lit("")), MESSAGE_LONGEST_KEPT, MESSAGE_KEEP).alias("job_state_message"),
        F.coalesce(F.col("state.user_cancelled_or_timeout"), F.lit(False)).alias("job_user_cancelled_or_timeout"),
        F.col("run_page_url").alias("job_run_page_url"),
        F.col("run_type").alias("job_run_type"),
        (F.col("end_time") == 0).alias("job_is_running"),
        F.col("fetched_at").alias("_fetched_at"),
        F.col("page_no").alias("_page_no"),
        F.col("page_pos").alias("_page_pos"),
        F.col("cluster_spec.new_cluster").alias("_new_cluster"),
        F.col("creator_user_name").alias("_creator"),
    )


def as_landed(runs: DataFrame) -> DataFrame:
    """Stored run rows back in the landed shape that cluster and job recovery read."""
    return runs.select(
        "run_id",
        F.col("job_id").cast("bigint").alias("job_id"),
        F.col("job_run_name").alias("run_name"),
        F.col("_creator").alias("creator_user_name"),
        F.col("job_start_time").alias("start_time"),
        F.coalesce(F.col("job_end_time"), F.lit(0)).alias("end_time"),
        F.struct(F.col("job_cluster_id").alias("cluster_id")).alias("cluster_instance"),
        F.struct(F.lit(None).cast("string").alias("existing_cluster_id"), F.col("_new_cluster").alias("new_cluster")).alias("cluster_spec"),
    )


def number_runs(runs: DataFrame, start: int | Column = 1) -> DataFrame:
    """Give runs ``run_event_no`` start, start + 1, ... in landing order (page, then position)."""
    if isinstance(start, int):
        numbered = global_positions(runs, [F.col("_page_no"), F.col("_page_pos"), F.col("run_id")],
                                    out="run_event_no", start=start)
    else:
        numbered = global_positions(runs, [F.col("_page_no"), F.col("_page_pos"), F.col("run_id")],
                                    out="run_event_no", start=0)
        numbered = numbered.withColumn("run_event_no", F.col("run_event_no") + start)
    return numbered.select(*RUN_COLUMNS, *[c for c in runs.columns if c in RUN_LINEAGE])


def number_by_place(runs: DataFrame) -> DataFrame:
    """Give runs a ``run_event_no`` made of their page and their place in it.

    It rises in landing order like that of ``number_runs``, but leaves gaps and needs no sort of all runs.
    """
    number = F.shiftleft(F.col("_page_no"), 24) + F.col("_page_pos") + 1
    return runs.withColumn("run_event_no", number.cast("bigint"))


def curated_runs(runs: DataFrame) -> DataFrame:
    return runs.select(*RUN_COLUMNS)


def has_tenant(pattern: str | None) -> Column:
    """True for runs with a JAR parameter containing ``pattern`` (literal, case-sensitive).

    A NULL or empty pattern keeps every run.
    """
    if not pattern:
        return F.lit(True)
    return F.coalesce(F.exists(F.col(JAR_PARAMETERS), lambda p: p.contains(F.lit(pattern))), F.lit(False))


def tenant_runs(latest: DataFrame, pattern: str | None) -> DataFrame:
    return latest.where(has_tenant(pattern)).select(
        "run_id", "job_id", "run_name", F.col(JAR_PARAMETERS).alias("parameters")
    )


def distinct_run_params(latest: DataFrame, marker: str) -> DataFrame:
    """Distinct JAR parameters containing ``marker``: a way to discover tenant names."""
    return (
        latest.select(F.explode(F.col(JAR_PARAMETERS)).alias("parameter"))
        .where(F.col("parameter").contains(F.lit(marker)))
        .distinct()
    )


def lookup_runs_by_job(raw_runs: DataFrame, job_id: int) -> DataFrame:
    """The latest snapshot of each run of one job."""
    return latest_where(raw_runs, "run_id", F.col("job_id") == F.lit(job_id)).select(
        "run_id", "start_time", "end_time",
        F.col("state.life_cycle_state").alias("life_cycle_state"),
        F.col("state.result_state").alias("result_state"),
    )


def runs_in_progress(latest: DataFrame, raw_runs: DataFrame) -> DataFrame:
    """Runs unfinished at the last listing, with their age at that listing."""
    last_listing_ms = raw_runs.select(F.unix_millis(F.max("fetched_at"))).scalar()
    return latest.where(F.col("end_time") == 0).select(
        "run_id", "job_id", "start_time",
        F.col("state.life_cycle_state").alias("life_cycle_state"),
        ((last_listing_ms - F.col("start_time")) / F.lit(60000.0)).alias("age_minutes"),
    )


def run_pulses(runs: DataFrame) -> DataFrame:
    """On and off points of each run for a step chart; unfinished runs have two points."""
    start, end = F.col("job_start_time"), F.col("job_end_time")
    pulse = lambda no, ts, running: F.struct(F.lit(no).alias("pulse_no"), ts.alias("timestamp"), F.lit(running).alias("running"))
    opened = F.array(pulse(1, start - 1, False), pulse(2, start, True))
    closed = F.array(pulse(3, end, True), pulse(4, end + 1, False))
    pulses = F.when(end.isNull(), opened).otherwise(F.concat(opened, closed))
    return runs.select("run_id", "job_cluster_id", F.inline(pulses))


def job_run_outcomes(runs: DataFrame) -> DataFrame:
    """Run outcomes per job and its failure rate among decided runs."""
    result = F.col("job_result_state")
    succeeded = result == "SUCCESS"
    failed = result.isin("FAILED", "TIMEDOUT")
    canceled = result == "CANCELED"
    running = F.col("job_is_running")
    other = ~F.coalesce(succeeded | failed | canceled | running, F.lit(False))
    agg = runs.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(canceled).alias("canceled"),
        F.count_if(running).alias("running"),
        F.count_if(other).alias("other"),
    )
    decided = F.col("succeeded") + F.col("failed") + F.col("canceled")
    return agg.withColumn("failure_rate", F.when(decided > 0, F.col("failed") / decided))


def runs_in_start_order(runs: DataFrame) -> DataFrame:
    """Runs numbered by start time (ties by run id), for ordered dashboards and exports."""
    return global_positions(
        runs.select("run_id", "job_id", "job_run_name", "job_start_time", "job_start_time_dt"),
        [F.col("job_start_time"), F.col("run_id")],
    ).select("position", "run_id", "job_id", "job_run_name", "job_start_time_dt")
