"""Scheduled jobs against the runs that their schedules should have started."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.functions import quartz
from fleetcost.functions.columns import MS_PER_DAY, MS_PER_MINUTE
from fleetcost.functions.scan import ordered_scan
from fleetcost.sources.store import stored_copy

GRACE_MINUTES = 15


def missed_runs(latest_jobs: DataFrame, latest_runs: DataFrame, grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """How often each active scheduled job should have started, and how often no periodic run did in time.

    Firings count over the time that the run history covers, from the job's creation on.  One is met
    by a periodic run that starts less than ``grace_minutes`` later and before the next firing, so in
    time order a run must come right after it.
    """
    begin, end = latest_runs.agg(F.min("start_time"), F.max("start_time")).first()
    begin, end = begin or 0, end or 0
    grace = grace_minutes * MS_PER_MINUTE
    schedule = F.col("settings.schedule")
    jobs = latest_jobs.where(F.coalesce(schedule["pause_status"], F.lit("")) != "PAUSED").select(
        "job_id", schedule["quartz_cron_expression"].alias("cron"), F.coalesce(schedule["timezone_id"], F.lit("UTC")).alias("timezone"),
        F.greatest("created_time", F.lit(begin)).alias("since"))
    day = lambda ms, more: F.date_from_unix_date(F.lit(ms // MS_PER_DAY + more))
    # A day more on each side, since local dates differ from UTC.
    scheduled = stored_copy(quartz.schedules(jobs.select("cron", "timezone").distinct(), day(begin, -1), day(end, 1)), "schedules")
    jobs = jobs.join(scheduled.select("cron", "timezone"), ["cron", "timezone"])
    fired = jobs.join(quartz.firings(scheduled), ["cron", "timezone"]).select(
        "job_id", F.col("fires_at").alias("at"), F.lit(0).alias("is_run"), (
            (F.col("fires_at") >= F.col("since")) & (F.col("fires_at") < end - grace)).alias("counts"))
    started = latest_runs.where("trigger = 'PERIODIC'").select("job_id", F.col("start_time").alias("at"), F.lit(1).alias("is_run"), F.lit(False).alias("counts"))
    followed = ordered_scan(fired.union(started), ["job_id"], F.floor(F.col("at") / MS_PER_DAY), ["at", "is_run"],
                            leads=[("next_at", F.col("at")), ("next_is_run", F.col("is_run"))], key_filter=jobs.select("job_id"))
    met = (F.col("next_is_run") == 1) & (F.col("next_at") - F.col("at") < grace)
    missed = F.col("counts") & ~F.coalesce(met, F.lit(False))
    counted = followed.groupBy("job_id").agg(
        F.count_if("counts").alias("expected"), F.count_if(missed).alias("missed"), F.max(F.when(missed, F.col("at"))).alias("last_missed"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return jobs.select("job_id").join(counted, "job_id", "left").select("job_id", count("expected"), count("missed"), "last_missed")
