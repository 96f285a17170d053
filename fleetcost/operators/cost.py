"""Runtime, spend and worker demand per VM type, job, day, tenant and user.

*Priced runs* are curated runs joined to their cluster (on the cluster they
actually ran on) and to the validated price of the cluster's VM type.  The
price list is a small hand-kept dimension and is broadcast behind a size check;
the run/cluster join is left to Spark, whose adaptive execution picks a
broadcast or splits a skewed shared cluster at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.columns import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, utc_to_epoch_ms
from fleetcost.functions.scan import ordered_scan

DEFAULT_WIDTH_MINUTES = 15
PRICE_RATES = [
    ("on_demand_cost", "hourly_price"),
    ("reserved_1_year_cost", "hourly_price_reserved_1_year"),
    ("reserved_3_year_cost", "hourly_price_reserved_3_year"),
    ("spot_cost", "hourly_price_spot"),
]


def minutes() -> Column:
    return F.col("job_setup_duration") + F.col("job_execution_duration")


def priced_runs(runs: DataFrame, clusters: DataFrame, prices: DataFrame) -> DataFrame:
    """Runs with their cluster's VM type, size and price; unpriced types drop out."""
    on_cluster = runs.join(
        clusters.select(F.col("cluster_id").alias("job_cluster_id"), "node_type_id", "max_workers"),
        "job_cluster_id",
    )
    price = prices.select(F.col("sku").alias("node_type_id"), *[r for _, r in PRICE_RATES])
    return on_cluster.join(price, "node_type_id").withColumn("mins", minutes())


def run_costs(priced: DataFrame) -> DataFrame:
    """One row per priced run with its worker cost (the driver is not billed)."""
    cost = F.col("max_workers") * F.col("hourly_price").cast("double") * F.col("mins") / F.lit(60.0)
    return priced.select(
        "run_id", "job_id", "job_run_name", "node_type_id", "max_workers", "mins", "hourly_price",
        cost.alias("run_cost"),
    )


def _days(start: str = "job_start_time_dt", end: str = "job_end_time_dt") -> Column:
    return F.datediff(F.max(end), F.min(start))


def cost_report(priced: DataFrame, group_cols: Sequence[str], per_worker: bool, compat: bool = False) -> DataFrame:
    """Total and average runtime, cost, and both totals per day of activity.

    ``days`` counts date boundaries from the earliest start to the latest end in
    the group; the daily figures are NULL when it is 0 or NULL.  ``compat``
    reproduces the original report, which multiplies hourly prices by minutes.
    """
    term = F.col("hourly_price").cast("double") * F.col("mins")
    if per_worker:
        term = F.col("max_workers") * term
    if not compat:
        term = term / F.lit(60.0)
    agg = priced.groupBy(*group_cols).agg(
        F.sum("mins").alias("total_runtime_mins"),
        F.avg("mins").alias("avg_runtime_mins"),
        F.sum(term).alias("total_cost"),
        _days().alias("_days"),
    )
    per_day = lambda c: F.when(F.col("_days") != 0, F.col(c) / F.col("_days"))
    return agg.select(
        *group_cols, "total_runtime_mins", "avg_runtime_mins", "total_cost",
        per_day("total_runtime_mins").alias("avg_daily_runtime_mins"),
        per_day("total_cost").alias("avg_daily_run_cost"),
    )


def analysis_begin(runs: DataFrame) -> Column:
    """Midnight of the earliest run start, as a scalar subquery."""
    return runs.select(F.to_date(F.min("job_start_time_dt")).cast("timestamp_ntz")).scalar()


def analysis_bounds(runs: DataFrame) -> DataFrame:
    return runs.agg(
        F.to_date(F.min("job_start_time_dt")).cast("timestamp_ntz").alias("begin_datetime"),
        F.max("job_end_time_dt").alias("end_datetime"),
    )


def bucket_runs(priced: DataFrame, begin: Column, width: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Each priced run in the ``width``-minute bucket of its start.

    Seconds are dropped before rounding up, so a start at 00:15:59 falls in
    00:15 and one at 00:16:00 in 00:30.
    """
    diff = F.timestamp_diff("MINUTE", begin, F.col("job_start_time_dt")).cast("int")
    round_up = (F.ceil(diff / F.lit(width)) * F.lit(width)).cast("int")
    return priced.select(
        "run_id", "job_run_name", "node_type_id", "job_start_time_dt",
        diff.alias("diff"),
        round_up.alias("diff_round_up"),
        F.timestamp_add("MINUTE", round_up, begin).alias("job_start_datetime_15_min_interval"),
        "max_workers",
    )


def demand_by_bucket(bucketed: DataFrame) -> DataFrame:
    """Worker demand per VM type and bucket; the mean rounds half up."""
    return bucketed.groupBy("node_type_id", "job_start_datetime_15_min_interval").agg(
        F.max("max_workers").alias("max_workers"),
        F.sum("max_workers").cast("bigint").alias("total_workers"),
        F.round(F.avg("max_workers")).cast("bigint").alias("avg_workers"),
    )


def sku_sizing(demand: DataFrame) -> DataFrame:
    """Peak bucket demand per VM type."""
    return demand.groupBy("node_type_id").agg(
        F.max("max_workers").alias("max_of_max_workers"),
        F.max("avg_workers").alias("max_of_avg_workers"),
        F.max("total_workers").alias("max_of_total_workers"),
    )


def top_jobs_by_cost(report: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most expensive run names per VM type (ties by name, NULL last)."""
    w = Window.partitionBy("node_type_id").orderBy(F.col("total_cost").desc(), F.col("job_run_name").asc_nulls_last())
    return (
        report.where(F.col("total_cost").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("node_type_id", F.col("rank").cast("int").alias("rank"), "job_run_name", "total_cost")
    )


def cost_by_job_day(costs: DataFrame, runs: DataFrame) -> DataFrame:
    return (
        costs.join(runs.select("run_id", "job_start_time_dt"), "run_id")
        .groupBy("job_id", F.to_date("job_start_time_dt").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("mins").alias("total_runtime_mins"),
            F.sum("run_cost").alias("total_cost"),
        )
    )


def cost_by_tenant(costs: DataFrame, latest_runs: DataFrame, patterns: Sequence[str | None]) -> DataFrame:
    """Runtime and cost per tenant pattern (literal substring of a JAR parameter).

    A run matching several patterns counts for each; a pattern matching nothing
    still gets a row.  The pattern list is an argument, so its size is known.
    """
    spark = costs.sparkSession
    listed = spark.createDataFrame([(p,) for p in patterns], "tenant_pattern string")
    params = F.col("task.spark_jar_task.parameters")
    matches = F.filter(
        F.array(*[F.lit(p).cast("string") for p in patterns]),
        lambda p: F.when(p.isNull() | (p == ""), F.lit(True)).otherwise(
            F.coalesce(F.exists(params, lambda x: x.contains(p)), F.lit(False))
        ),
    )
    per_run = latest_runs.select("run_id", F.explode(F.array_distinct(matches)).alias("tenant_pattern"))
    agg = (
        costs.join(per_run, "run_id")
        .groupBy("tenant_pattern")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("mins").alias("total_runtime_mins"),
            F.sum("run_cost").alias("total_cost"),
        )
    )
    return F.broadcast(listed).join(agg, listed["tenant_pattern"].eqNullSafe(agg["tenant_pattern"]), "left").select(
        listed["tenant_pattern"], F.coalesce(agg["runs"], F.lit(0)).alias("runs"), "total_runtime_mins", "total_cost"
    )


def cost_by_creator(costs: DataFrame, latest_runs: DataFrame) -> DataFrame:
    creators = latest_runs.select("run_id", F.lower(F.trim(F.col("creator_user_name"))).alias("creator"))
    return (
        costs.join(creators, "run_id")
        .groupBy("creator")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("mins").alias("total_runtime_mins"),
            F.sum("run_cost").alias("total_cost"),
        )
    )


def cost_by_price_plan(priced: DataFrame) -> DataFrame:
    """What each VM type's runs cost on demand, reserved for one or three years, and on spot."""
    term = lambda rate: F.col("max_workers") * F.col(rate).cast("double") * F.col("mins") / F.lit(60.0)
    return priced.groupBy("node_type_id").agg(*[F.sum(term(rate)).alias(name) for name, rate in PRICE_RATES])


def unpriced_node_types(runs: DataFrame, clusters: DataFrame, prices: DataFrame) -> DataFrame:
    """VM types that runs used but the price list cannot price."""
    on_cluster = runs.join(
        clusters.select(F.col("cluster_id").alias("job_cluster_id"), "node_type_id"), "job_cluster_id"
    ).where(F.col("node_type_id").isNotNull())
    priced_types = (
        prices.where(F.col("hourly_price").isNotNull()).select(F.col("sku").alias("node_type_id"))
    )
    return (
        on_cluster.join(priced_types, "node_type_id", "left_anti")
        .groupBy("node_type_id")
        .agg(F.count(F.lit(1)).alias("runs"), F.sum(minutes()).alias("total_runtime_mins"))
    )


def peak_concurrent_runs(priced: DataFrame, bucket_ms: int = MS_PER_HOUR) -> DataFrame:
    """Most runs and most workers busy at one instant per VM type.

    A sweep over run starts (+1) and ends (-1, processed first on ties because
    ends are exclusive) keeps a running count per VM type; the scan is split into
    time buckets so one dominant VM type still spreads over many tasks.
    """
    finished = priced.where(F.col("job_end_time").isNotNull() & (F.col("job_end_time") > F.col("job_start_time")))
    workers = F.coalesce(F.col("max_workers"), F.lit(0)).cast("bigint")
    points = finished.select(
        "node_type_id",
        F.inline(F.array(
            F.struct(F.col("job_start_time").alias("ts"), F.lit(1).alias("d"), workers.alias("w"), F.col("run_id")),
            F.struct(F.col("job_end_time").alias("ts"), F.lit(-1).alias("d"), (-workers).alias("w"), F.col("run_id")),
        )),
    )
    swept = ordered_scan(
        points, ["node_type_id"], F.floor(F.col("ts") / F.lit(bucket_ms)),
        [F.col("ts"), F.col("d"), F.col("run_id")],
        sums=[("_runs", F.col("d")), ("_workers", F.col("w"))],
    )
    return swept.groupBy("node_type_id").agg(
        F.max("_runs").cast("bigint").alias("peak_runs"),
        F.max("_workers").cast("bigint").alias("peak_workers"),
    )


def reservation_advice(priced: DataFrame, runs: DataFrame, step_ms: int = DEFAULT_WIDTH_MINUTES * MS_PER_MINUTE) -> DataFrame:
    """Each VM type's steady worker floor, and what reserving it would save.

    Demand is read at marks ``step_ms`` apart over the run history.  The floor is what
    demand reaches at nine in ten of the marks with any demand.  Runs are first reduced
    to changes of demand per VM type and mark, so the windows grow with the time span only.
    """
    begin = utc_to_epoch_ms(analysis_begin(runs))
    marks = F.floor((utc_to_epoch_ms(runs.select(F.max("job_end_time_dt")).scalar()) - begin) / F.lit(step_ms)) + 1
    first_mark = lambda time: F.ceil((F.col(time) - begin) / F.lit(step_ms))
    workers = F.coalesce(F.col("max_workers"), F.lit(0)).cast("bigint")
    changes = priced.where(F.col("job_end_time") > F.col("job_start_time")).select("node_type_id", F.inline(F.array(
        F.struct(first_mark("job_start_time").alias("at"), workers.alias("change")),
        F.struct(F.least(first_mark("job_end_time"), marks).alias("at"), (-workers).alias("change")),
    ))).groupBy("node_type_id", "at").agg(F.sum("change").alias("change"))
    per_type = Window.partitionBy("node_type_id")
    in_time = per_type.orderBy("at")
    demand = changes.select(
        "node_type_id", F.sum("change").over(in_time).alias("workers"), (F.lead("at").over(in_time) - F.col("at")).alias("held"),
    ).where("workers > 0").groupBy("node_type_id", "workers").agg(F.sum("held").alias("held"))
    ranked = demand.select(
        "*", F.sum("held").over(per_type).alias("busy"), F.sum("held").over(per_type.orderBy(F.desc("workers"))).alias("reached"))
    steady = ranked.withColumn("floor", F.max(F.when(F.col("reached") * 10 >= F.col("busy") * 9, F.col("workers"))).over(per_type))
    usage = steady.groupBy("node_type_id", "busy", "floor").agg(F.sum(F.col("held") * F.least("workers", "floor")).alias("used"))
    rates = priced.groupBy("node_type_id").agg(*[F.max(rate).cast("double").alias(rate) for _, rate in PRICE_RATES[:3]])
    known = rates.join(usage, "node_type_id", "left").fillna(0, ["busy", "floor", "used"]).withColumn("marks", marks)
    saving = lambda years, rate: F.lit(years * 8760) * (
        F.col("used") / F.col("marks") * F.col("hourly_price") - F.col("floor") * F.col(rate))
    return known.select(
        "node_type_id", (F.col("busy") / F.col("marks")).alias("busy_share"), F.col("floor").alias("floor_workers"),
        saving(1, "hourly_price_reserved_1_year").alias("saving_1_year"),
        saving(3, "hourly_price_reserved_3_year").alias("saving_3_year"),
    )


def failure_streaks(runs: DataFrame, costs: DataFrame, bucket_ms: int = MS_PER_DAY) -> DataFrame:
    """Each job's series of failed or timed-out runs between successes, with cost and recovery.

    Runs with other results neither belong to a streak nor end one.  A running count of
    successes, split into time buckets for busy jobs, tells the streaks apart; the success
    that ends a streak is counted to it.
    """
    decided = runs.where(F.col("job_result_state").isin("SUCCESS", "FAILED", "TIMEDOUT")).select(
        "job_id", "run_id", "job_start_time", "job_end_time", (F.col("job_result_state") == "SUCCESS").alias("_ok"),
    ).join(costs.select("run_id", "run_cost"), "run_id", "left")
    counted = ordered_scan(
        decided, ["job_id"], F.floor(F.col("job_start_time") / F.lit(bucket_ms)), [F.col("job_start_time"), F.col("run_id")],
        sums=[("_successes", F.col("_ok").cast("int"))],
    )
    failed = lambda value: F.when(~F.col("_ok"), value)
    streaks = counted.groupBy("job_id", (F.col("_successes") - F.col("_ok").cast("int")).alias("_streak")).agg(
        F.min(failed(F.struct("job_start_time", "run_id"))).alias("_first"),
        F.count_if(~F.col("_ok")).alias("failed_runs"),
        F.max(F.when(F.col("_ok"), F.col("job_end_time"))).alias("recovered_at"),
        F.sum(failed(F.col("run_cost"))).alias("failed_cost"),
    )
    return streaks.where("failed_runs > 0").select(
        "job_id", F.col("_first.run_id").alias("first_run_id"), "failed_runs", F.col("_first.job_start_time").alias("failed_from"),
        "recovered_at", ((F.col("recovered_at") - F.col("_first.job_start_time")) / F.lit(float(MS_PER_HOUR))).alias("recovery_hours"),
        "failed_cost",
    )


def approx_runtime_quantiles(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile run minutes per VM type (rank error <= n / accuracy)."""
    q = F.percentile_approx("mins", [0.5, 0.9, 0.99], accuracy)
    return (
        priced.where(F.col("mins").isNotNull())
        .groupBy("node_type_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
        .select("node_type_id", "runs", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def approx_daily_active_jobs(latest_runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Runs started per UTC day and an estimate of the distinct jobs among them."""
    from fleetcost.functions.columns import epoch_ms_to_utc

    return (
        latest_runs.groupBy(F.to_date(epoch_ms_to_utc("start_time")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.approx_count_distinct("job_id", rsd).cast("double").alias("active_jobs"),
        )
    )


def forecast_peak_workers(demand: DataFrame, horizon_weeks: int = 1) -> DataFrame:
    """Next week's peak 15-minute worker demand per VM type from a weekly trend.

    Weekly peaks of ``total_workers`` are fitted with a least-squares line per VM
    type (week index as x); the forecast is the line at the next week, never
    below zero.  With one week of history the forecast is that week's peak.
    """
    weekly = demand.groupBy(
        "node_type_id",
        F.date_trunc("week", F.col("job_start_datetime_15_min_interval").cast("timestamp")).alias("_week_ts"),
    ).agg(F.max("total_workers").alias("_peak"))
    weekly = weekly.withColumn("_week", F.to_date("_week_ts"))
    origin = weekly.select(F.min("_week")).scalar()
    indexed = weekly.withColumn("_x", (F.datediff("_week", origin) / F.lit(7)).cast("double"))
    fit = indexed.groupBy("node_type_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max("_x").alias("_last_x"),
        F.max_by("_peak", "_x").alias("last_week_peak"),
        F.max("_week").alias("_last_week"),
        F.regr_slope("_peak", "_x").alias("_slope"),
        F.regr_intercept("_peak", "_x").alias("_intercept"),
        F.avg("_peak").alias("mean_weekly_peak"),
    )
    target_x = F.col("_last_x") + F.lit(float(horizon_weeks))
    trend = F.col("_intercept") + F.col("_slope") * target_x
    forecast = F.when(F.col("_slope").isNull(), F.col("last_week_peak").cast("double")).otherwise(F.greatest(trend, F.lit(0.0)))
    return fit.select(
        "node_type_id", "weeks",
        F.date_add("_last_week", 7 * horizon_weeks).alias("forecast_week"),
        F.col("last_week_peak").cast("bigint").alias("last_week_peak"),
        "mean_weekly_peak",
        F.coalesce(F.col("_slope"), F.lit(0.0)).alias("weekly_trend"),
        forecast.alias("forecast_peak_workers"),
    )


def bucket_runs_by_day(priced: DataFrame, width: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Buckets labelled from each run's own UTC midnight instead of a global origin.

    Needs no global minimum, so a stream can bucket each run on arrival.  For a
    width that divides a day the labels equal those of ``bucket_runs``.
    """
    return bucket_runs(priced, F.to_date("job_start_time_dt").cast("timestamp_ntz"), width)
