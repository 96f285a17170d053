"""Cluster timelines: events with sizes and carried bounds, filler rows while off, uptime.

Every per-cluster running value (numbering, carried autoscale bounds, the last
termination, the previous state) is computed with ``ordered_scan``, which
splits a busy cluster's rows into time buckets.  One shared cluster holding a
large share of all events is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.columns import MS_PER_DAY, MS_PER_HOUR, epoch_ms_to_utc
from fleetcost.functions.scan import in_buckets, ordered_scan

TIMELINE_TYPES = ["RUNNING", "RESIZING", "TERMINATING"]
FILLER_STATE = "TERMINATED"
# Width of the time buckets that per-cluster scans are split into.
SCAN_BUCKET_MS = MS_PER_DAY


def _bucket(ts: str = "timestamp", width: int = SCAN_BUCKET_MS) -> Column:
    return F.floor(F.col(ts) / F.lit(width))


def _group(rows: DataFrame) -> list[str]:
    """The column with the scan group of each row, if there is one."""
    return [c for c in rows.columns if c == "_b"]


def timeline_events(raw_events: DataFrame) -> DataFrame:
    """Distinct landed events of the timeline types, with worker counts and own bounds.

    Exact copies (same page and position) collapse before any shuffle on the
    cluster, so a page landed many times cannot crowd one task.
    """
    kind = F.col("type")
    sized = kind.isin("RUNNING", "RESIZING")
    resizing = kind == "RESIZING"
    return (
        raw_events.where(kind.isin(*TIMELINE_TYPES))
        .select(
            "cluster_id", "timestamp", "type", "page_no", "page_pos",
            F.when(sized, F.coalesce(F.col("details.current_num_workers"), F.lit(0))).otherwise(F.lit(0)).alias("current_num_workers"),
            F.when(sized, F.coalesce(F.col("details.target_num_workers"), F.lit(0))).otherwise(F.lit(0)).alias("target_num_workers"),
            F.when(resizing, F.col("details.cluster_size.autoscale.min_workers")).alias("own_min"),
            F.when(resizing, F.col("details.cluster_size.autoscale.max_workers")).alias("own_max"),
        )
        .distinct()
    )


def _scan_real(raw_events: DataFrame, known: DataFrame | None, bucket_ms: int) -> DataFrame:
    landed = raw_events.where(F.col("type").isin(*TIMELINE_TYPES)).select("cluster_id", "timestamp")
    is_edge = F.col("type").isin("RUNNING", "TERMINATING")
    positive = lambda c: F.when(F.col(c) > 0, F.col(c))
    return ordered_scan(
        in_buckets(timeline_events(raw_events), ["cluster_id"], _bucket(width=bucket_ms), known, landed), ["cluster_id"], None,
        [F.col("timestamp"), F.col("page_no"), F.col("page_pos")],
        index="_real_no",
        lasts=[("_last_min", F.col("own_min")), ("_last_max", F.col("own_max"))],
        last_befores=[
            ("_prev_edge", F.when(is_edge, F.col("type"))),
            ("_last_term", F.when(F.col("type") == "TERMINATING", F.col("timestamp"))),
        ],
        first_befores=[("_first_min", positive("own_min")), ("_first_max", positive("own_max"))],
    )


def _fillers(rows: DataFrame, start: Column, step_ms: int) -> DataFrame:
    """TERMINATED rows at start + k * step (k >= 1) strictly before each row's timestamp."""
    first = start + F.lit(step_ms)
    due = start.isNotNull() & (first < F.col("timestamp"))
    times = F.when(due, F.sequence(first, F.col("timestamp") - F.lit(1), F.lit(step_ms).cast("bigint")))
    return rows.select("*", F.posexplode(times).alias("_k", "_filler_ts"))


def _event_columns(df: DataFrame, *carried: str) -> DataFrame:
    return df.select(
        *carried,
        F.col("cluster_event_no").cast("bigint").alias("cluster_event_no"),
        "cluster_id",
        F.col("timestamp").cast("bigint").alias("timestamp"),
        epoch_ms_to_utc("timestamp").alias("timestamp_dt"),
        "cluster_state", "cluster_status_flag",
        F.col("cluster_min_workers").cast("int").alias("cluster_min_workers"),
        F.col("cluster_max_workers").cast("int").alias("cluster_max_workers"),
        F.col("current_num_workers").cast("int").alias("current_num_workers"),
        F.col("target_num_workers").cast("int").alias("target_num_workers"),
    )


def timeline_stretches(raw_events: DataFrame, known_clusters: DataFrame | None = None,
                       filler_step_ms: int = MS_PER_HOUR, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """The real rows of the timeline, each with a description of the fillers between it and the next real row.

    Fillers can outnumber real rows many times.  Their places follow from the real rows alone, so
    only these are shuffled and numbered, and ``events_of`` writes the fillers out where they are wanted.
    """
    scanned = _scan_real(raw_events, known_clusters, bucket_ms).select(
        "cluster_id", "timestamp", "type", "page_no", "page_pos", "current_num_workers", "target_num_workers",
        "_real_no", "_prev_edge", "_last_term", "_b",
        F.coalesce(F.col("_last_min"), F.lit(0)).alias("cluster_min_workers"),
        F.coalesce(F.col("_last_max"), F.lit(0)).alias("cluster_max_workers"),
    )
    kind, ts, was_off = F.col("type"), F.col("timestamp"), F.col("_prev_edge") == "TERMINATING"
    # Fillers due strictly before a time, for a cluster off since another.
    due = lambda since, until: F.greatest(F.floor((until - since - F.lit(1)) / F.lit(filler_step_ms)), F.lit(0))
    numbered = ordered_scan(
        scanned, ["cluster_id"], None, [ts, F.col("page_no"), F.col("page_pos")],
        sums=[("_filled", F.when((kind == "RUNNING") & was_off, due(F.col("_last_term"), ts)))],
        leads=[("_next_ts", ts)],
        nexts=[("_next_edge", F.when(kind != "RESIZING", F.struct("type", "cluster_min_workers", "cluster_max_workers")))],
    )
    off_since = F.when(kind == "TERMINATING", ts).when((kind == "RESIZING") & was_off, F.col("_last_term"))
    off = numbered.withColumn("_off_since", F.when(F.col("_next_edge.type") == "RUNNING", off_since))
    past = F.when(F.col("_off_since").isNull(), F.lit(0)).otherwise(due(F.col("_off_since"), ts))
    return off.select(
        "cluster_id", "_b", "timestamp", "type", "current_num_workers", "target_num_workers", "cluster_min_workers", "cluster_max_workers",
        (F.col("_real_no") + F.col("_filled") + past).alias("cluster_event_no"),
        F.when(F.col("_off_since").isNull(), F.lit(0)).otherwise(due(F.col("_off_since"), F.col("_next_ts")) - past).alias("fillers"),
        (F.col("_off_since") + past * F.lit(filler_step_ms)).alias("fillers_after"),
        F.lit(filler_step_ms).cast("bigint").alias("filler_step"),
        F.col("_next_edge.cluster_min_workers").alias("filler_min"), F.col("_next_edge.cluster_max_workers").alias("filler_max"),
    )


def events_of(stretches: DataFrame, *carried: str, most_fillers: int | None = None) -> DataFrame:
    """The timeline rows that ``timeline_stretches`` describes, after the ``carried`` columns joined to them.

    ``most_fillers`` keeps only so many fillers after each real row: none where only real rows count, one where
    only changes of size do.
    """
    fillers = F.col("fillers") if most_fillers is None else F.least("fillers", F.lit(most_fillers))
    rows = stretches.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), fillers.cast("bigint"))).alias("_k"))
    either = lambda real, filler: F.when(F.col("_k") == 0, real).otherwise(filler)
    return _event_columns(rows.select(
        *carried, "cluster_id",
        (F.col("cluster_event_no") + F.col("_k")).alias("cluster_event_no"),
        either(F.col("timestamp"), F.col("fillers_after") + F.col("_k") * F.col("filler_step")).alias("timestamp"),
        either(F.col("type"), F.lit(FILLER_STATE)).alias("cluster_state"),
        either(F.col("type") != "TERMINATING", F.lit(False)).alias("cluster_status_flag"),
        either(F.col("cluster_min_workers"), F.col("filler_min")).alias("cluster_min_workers"),
        either(F.col("cluster_max_workers"), F.col("filler_max")).alias("cluster_max_workers"),
        either(F.col("current_num_workers"), F.lit(0)).alias("current_num_workers"),
        either(F.col("target_num_workers"), F.lit(0)).alias("target_num_workers"),
    ), *carried)


def cluster_timeline(raw_events: DataFrame, known_clusters: DataFrame | None = None,
                     filler_step_ms: int = MS_PER_HOUR, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """The cluster_events table: real events of known clusters plus hourly fillers while off.

    Bounds are those of the latest RESIZING event at or before the row (0 when
    none).  The first RUNNING after a TERMINATING at t gets TERMINATED rows at
    t + k hours before it, with the RUNNING's bounds.  Rows are numbered per
    cluster by time, real rows before fillers on ties.
    """
    return events_of(timeline_stretches(raw_events, known_clusters, filler_step_ms, bucket_ms))


def cluster_timeline_compat(raw_events: DataFrame, known_clusters: DataFrame | None = None,
                            filler_step_ms: int = MS_PER_HOUR, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """The timeline exactly as the original loader wrote it.

    Differences from ``cluster_timeline``: every real row is flagged true; a
    bound is the row's own non-zero autoscale bound, else the first positive
    bound seen earlier, else 0; every RUNNING after the latest earlier
    TERMINATING refills the hours since it, numbered on from the RUNNING's own
    number, so numbers repeat.
    """
    scanned = _scan_real(raw_events, known_clusters, bucket_ms)
    bound = lambda own, first: F.coalesce(F.when(F.col(own) != 0, F.col(own)), F.col(first), F.lit(0))
    scanned = scanned.select(
        "*",
        bound("own_min", "_first_min").alias("cluster_min_workers"),
        bound("own_max", "_first_max").alias("cluster_max_workers"),
    )
    real = scanned.select(
        F.col("_real_no").alias("cluster_event_no"), "cluster_id", "timestamp",
        F.col("type").alias("cluster_state"), F.lit(True).alias("cluster_status_flag"),
        "cluster_min_workers", "cluster_max_workers", "current_num_workers", "target_num_workers",
    )
    refills = scanned.where(F.col("type") == "RUNNING")
    fillers = _fillers(refills, F.col("_last_term"), filler_step_ms).select(
        (F.col("_real_no") + F.col("_k")).alias("cluster_event_no"), "cluster_id",
        F.col("_filler_ts").alias("timestamp"),
        F.lit(FILLER_STATE).alias("cluster_state"), F.lit(False).alias("cluster_status_flag"),
        "cluster_min_workers", "cluster_max_workers",
        F.lit(0).alias("current_num_workers"), F.lit(0).alias("target_num_workers"),
    )
    return _event_columns(real.unionByName(fillers))


def run_spans(run_clusters: DataFrame) -> DataFrame:
    """First start, last end and whether any run is open, per run cluster.

    ``run_clusters`` has ``cluster_id``, ``start_time`` and ``end_time`` (0 while
    running).  Runs are reduced with a partial aggregate, so a busy cluster
    costs no skewed join.
    """
    return (
        run_clusters.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(
            F.min("start_time").alias("_first_start"),
            F.max("end_time").alias("_last_end"),
            F.max(F.col("end_time") == 0).alias("_open"),
        )
    )


def synthesize_run_events(latest_runs: DataFrame, inferred_clusters: DataFrame) -> DataFrame:
    """A start and a stop event for each recovered job cluster, spanning its runs.

    RUNNING (no. 1, flag true) at the earliest start; TERMINATING (no. 2, flag
    false) at the latest end, left out while any of its runs is unfinished.
    """
    spans = run_spans(latest_runs.select(
        F.col("cluster_instance.cluster_id").alias("cluster_id"), "start_time", "end_time"
    ))
    return events_from_spans(spans, inferred_clusters)


def events_from_spans(spans: DataFrame, inferred_clusters: DataFrame) -> DataFrame:
    joined = spans.join(inferred_clusters.select("cluster_id", "min_workers", "max_workers"), "cluster_id")
    event = lambda no, state, flag, ts: F.struct(
        F.lit(no).cast("bigint").alias("cluster_event_no"), ts.alias("timestamp"),
        F.lit(state).alias("cluster_state"), F.lit(flag).alias("cluster_status_flag"),
    )
    started = F.array(event(1, "RUNNING", True, F.col("_first_start")))
    stopped = F.array(event(2, "TERMINATING", False, F.col("_last_end")))
    events = F.when(F.col("_open"), started).otherwise(F.concat(started, stopped))
    rows = joined.select(
        "cluster_id", "min_workers", "max_workers", F.inline(events)
    ).select(
        "cluster_event_no", "cluster_id", "timestamp", "cluster_state", "cluster_status_flag",
        F.col("min_workers").alias("cluster_min_workers"), F.col("max_workers").alias("cluster_max_workers"),
        F.col("min_workers").alias("current_num_workers"), F.col("min_workers").alias("target_num_workers"),
    )
    return _event_columns(rows)


# ---------------------------------------------------------------------------
# Uptime
# ---------------------------------------------------------------------------

def uptime_rows(timeline: DataFrame, end_of_data: Column, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Real timeline rows with the state before them and the time of the next row.

    A cluster starts down.  After a TERMINATING row it is down, after any other
    row up.  ``_seg_end`` is the next real row's time, or ``end_of_data`` for
    the last row.  Rows that carry their scan group, ``_b``, are not grouped again.
    """
    real = timeline.where(F.col("cluster_state") != FILLER_STATE).select(
        "cluster_id", "cluster_event_no", "timestamp", "cluster_state", "current_num_workers", *_group(timeline)
    )
    scanned = ordered_scan(
        real, ["cluster_id"], None if _group(real) else _bucket(width=bucket_ms), [F.col("cluster_event_no")],
        last_befores=[("_was_up", F.col("cluster_state") != "TERMINATING")],
        leads=[("_next_ts", F.col("timestamp"))],
    )
    was_up = F.coalesce(F.col("_was_up"), F.lit(False))
    is_up = F.col("cluster_state") != "TERMINATING"
    return scanned.select(
        "*",
        (is_up & ~was_up).alias("_starts"),
        (~is_up & was_up).alias("_ends"),
        is_up.alias("_is_up"),
        F.coalesce(F.col("_next_ts"), end_of_data).alias("_seg_end"),
    )


def uptime_intervals(rows: DataFrame, end_of_data: Column, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Intervals from a start (first non-TERMINATING row while down) to the next TERMINATING.

    Boundary rows alternate start, end, start, ..., so numbering them gives the
    interval number.  Only these boundary rows are scanned a second time.
    """
    bounds = rows.where(F.col("_starts") | F.col("_ends")).select(
        "cluster_id", "cluster_event_no", "timestamp", "_starts", *_group(rows)
    )
    numbered = ordered_scan(
        bounds, ["cluster_id"], None if _group(bounds) else _bucket(width=bucket_ms), [F.col("cluster_event_no")], index="_bound_no"
    )
    grouped = numbered.groupBy("cluster_id", F.floor((F.col("_bound_no") + 1) / 2).cast("int").alias("interval_no")).agg(
        F.max(F.when(F.col("_starts"), F.col("timestamp"))).alias("up_from"),
        F.max(F.when(~F.col("_starts"), F.col("timestamp"))).alias("up_to"),
    )
    effective_end = F.coalesce(F.col("up_to"), end_of_data)
    return grouped.select(
        "cluster_id", "interval_no", "up_from", "up_to",
        ((effective_end - F.col("up_from")) / F.lit(60000.0)).alias("up_minutes"),
    )


def worker_segments(rows: DataFrame) -> DataFrame:
    """Spans of uptime with one worker count each.

    Each up row holds its worker count until the next real row, or the end of
    the data for the last one.
    """
    return rows.where(F.col("_is_up") & (F.col("_seg_end") > F.col("timestamp"))).select(
        "cluster_id", F.col("timestamp").alias("_from"), F.col("_seg_end").alias("_to"),
        F.col("current_num_workers").alias("_workers"),
    )


def autoscale_fit(latest_clusters: DataFrame, rows: DataFrame) -> DataFrame:
    """How long each autoscaled cluster ran at its bounds, and the sizes it typically had.

    Uptime is first summed per cluster and worker count, so a cluster's window
    holds no more rows than it had different sizes.
    """
    bounds = latest_clusters.select("cluster_id", "autoscale.min_workers", "autoscale.max_workers").dropna()
    held = worker_segments(rows).groupBy("cluster_id", "_workers").agg(F.sum(F.col("_to") - F.col("_from")).alias("_ms"))
    sizes = Window.partitionBy("cluster_id")
    shares = held.select(
        "*", F.sum("_ms").over(sizes).alias("_all_ms"),
        F.sum("_ms").over(sizes.orderBy("_workers").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto_ms"),
    )
    hours = lambda among: F.sum(F.when(among, F.col("_ms")).otherwise(F.lit(0))) / F.lit(float(MS_PER_HOUR))
    least_for = lambda percent: F.min(F.when(F.col("_upto_ms") * 100 >= F.col("_all_ms") * percent, F.col("_workers")))
    return shares.join(bounds, "cluster_id").groupBy("cluster_id", "min_workers", "max_workers").agg(
        hours(F.lit(True)).alias("up_hours"),
        hours(F.col("_workers") <= F.col("min_workers")).alias("hours_at_min"),
        hours(F.col("_workers") >= F.col("max_workers")).alias("hours_at_max"),
        least_for(50).alias("typical_workers"),
        least_for(95).alias("high_workers"),
    )


def daily_node_hours(rows: DataFrame) -> DataFrame:
    """Up hours and worker hours per cluster and UTC day; segments are split at midnight."""
    segments = worker_segments(rows)
    day_ms = F.lit(MS_PER_DAY)
    first_day = F.floor(F.col("_from") / day_ms)
    last_day = F.floor((F.col("_to") - F.lit(1)) / day_ms)
    per_day = segments.select("*", F.explode(F.sequence(first_day, last_day)).alias("_day"))
    overlap = F.least(F.col("_to"), (F.col("_day") + 1) * day_ms) - F.greatest(F.col("_from"), F.col("_day") * day_ms)
    return (
        per_day.select("cluster_id", "_day", overlap.alias("_ms"), "_workers")
        .groupBy("cluster_id", "_day")
        .agg(
            F.sum("_ms").alias("_up_ms"),
            F.sum(F.col("_ms") * F.col("_workers")).alias("_worker_ms"),
        )
        .where(F.col("_up_ms") > 0)
        .select(
            "cluster_id",
            F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
            (F.col("_up_ms") / F.lit(float(MS_PER_HOUR))).alias("up_hours"),
            (F.col("_worker_ms") / F.lit(float(MS_PER_HOUR))).alias("worker_hours"),
        )
    )


def idle_time(intervals: DataFrame, runs: DataFrame, end_of_data: Column,
              bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Up, busy and idle hours per cluster.

    A sweep over interval and run boundaries, in time order per cluster, counts
    open intervals and open runs; time with both counts positive is busy.  Runs
    without an end stay open to the end of the data, overlapping runs count once.
    """
    up_end = F.coalesce(F.col("up_to"), end_of_data)
    up_points = intervals.select(
        "cluster_id",
        F.inline(F.array(
            F.struct(F.col("up_from").alias("ts"), F.lit(1).alias("d_up"), F.lit(0).alias("d_run")),
            F.struct(up_end.alias("ts"), F.lit(-1).alias("d_up"), F.lit(0).alias("d_run")),
        )),
    )
    with_uptime = intervals.select("cluster_id").distinct()
    valid = runs.where(
        F.col("job_cluster_id").isNotNull()
        & (F.col("job_end_time").isNull() | (F.col("job_end_time") > F.col("job_start_time")))
    ).select(F.col("job_cluster_id").alias("cluster_id"), "job_start_time", "job_end_time")
    run_points = valid.select(
        "cluster_id",
        F.inline(F.when(
            F.col("job_end_time").isNull(),
            F.array(F.struct(F.col("job_start_time").alias("ts"), F.lit(0).alias("d_up"), F.lit(1).alias("d_run"))),
        ).otherwise(F.array(
            F.struct(F.col("job_start_time").alias("ts"), F.lit(0).alias("d_up"), F.lit(1).alias("d_run")),
            F.struct(F.col("job_end_time").alias("ts"), F.lit(0).alias("d_up"), F.lit(-1).alias("d_run")),
        ))),
    )
    # Points tied on every ordering column are identical, so their order cannot
    # change a running sum or a segment length.
    points = up_points.unionByName(run_points)
    swept = ordered_scan(
        points, ["cluster_id"], _bucket("ts", bucket_ms), [F.col("ts"), F.col("d_up"), F.col("d_run")],
        sums=[("_ups", F.col("d_up")), ("_runs", F.col("d_run"))],
        leads=[("_next", F.col("ts"))],
        key_filter=with_uptime,
    )
    length = F.coalesce(F.col("_next"), F.col("ts")) - F.col("ts")
    busy = swept.groupBy("cluster_id").agg(
        F.sum(F.when((F.col("_ups") > 0) & (F.col("_runs") > 0), length).otherwise(F.lit(0))).alias("_busy_ms")
    )
    up = intervals.groupBy("cluster_id").agg(F.sum(up_end - F.col("up_from")).alias("_up_ms"))
    hours = lambda c: F.col(c) / F.lit(float(MS_PER_HOUR))
    return up.join(busy, "cluster_id", "left").select(
        "cluster_id",
        hours("_up_ms").alias("up_hours"),
        F.coalesce(hours("_busy_ms"), F.lit(0.0)).alias("busy_hours"),
        (hours("_up_ms") - F.coalesce(hours("_busy_ms"), F.lit(0.0))).alias("idle_hours"),
    )


def events_of_known_clusters(raw_events: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct landed events (copies once) of clusters that are listed or recovered."""
    return raw_events.distinct().join(known.select("cluster_id"), "cluster_id", "left_semi").select(*raw_events.columns)
