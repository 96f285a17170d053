"""Hand-worked cases on small rows built here (all names and values are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from fleetcost.functions.columns import cut_text, epoch_ms_to_utc
from fleetcost.functions.cron import schedule_slots
from fleetcost.functions.masking import replace_in_order, rules_in_order
from fleetcost.operators import clusters as clusters_ops, cost, links, runs as runs_ops, timeline
from fleetcost.schemas import MASK_RULES_DDL, RAW_CLUSTER_EVENTS_DDL, RAW_CLUSTERS_DDL, RAW_JOBS_DDL, RAW_RUNS_DDL

MIN = 60_000
T0 = 1_700_000_000_000
FETCHED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_schedule_slots(spark):
    cases = [
        ("0 30 1 ? * 2", "Monday", 1, 30), ("0 0 3 ? * 2", "Monday", 3, 0), ("0 0 1 ? * 2", "Monday", 1, 0),
        ("13 0 12 ? * Tue", "Tuesday", 12, 0), ("0 0 9 * * ?", "Everyday", 9, 0), ("50 0 5 ? * Tue", "Tuesday", 5, 0),
        ("0 0 12 * * ?", "Everyday", 12, 0), ("0 30 0 * * ?", "Everyday", 0, 30), ("0 0 15 ? * 2", "Monday", 15, 0),
        ("0 0/5 * * * ?", "NA", -1, -1), (None, "NA", -1, -1), ("", "NA", -1, -1), (" 0 0 7 ? * tue ", "Tuesday", 7, 0),
        ("0 0 4 28 * ?", "NA", 4, 0), ("0 5 1 ? * MON-FRI", "NA", 1, 5), ("0 0", "NA", -1, -1),
        ("0 0 7 ? * 1", "Sunday", 7, 0), ("0 15 6-10 * * ?", "NA", -1, 15),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "cron string")
    day, hour, minute = schedule_slots("cron")
    got = [tuple(r) for r in df.select(day, hour, minute).collect()]
    assert got == [c[1:] for c in cases]


def test_epoch_to_utc_and_weekday(spark):
    df = spark.createDataFrame([(1660940445279,)], "ms bigint")
    row = df.select(epoch_ms_to_utc("ms").alias("t"), F.date_format(epoch_ms_to_utc("ms"), "EEEE").alias("d")).first()
    assert row.t == dt.datetime(2022, 8, 19, 20, 20, 45) and row.d == "Friday"


def test_cut_text_edges(spark):
    df = spark.createDataFrame([("a" * 50,), ("b" * 51,), ("c" * 399,), ("d" * 400,)], "s string")
    got = [r[0] for r in df.select(cut_text("s", 50, 48)).collect()][:2]
    assert got == ["a" * 50, "b" * 48 + ".."]
    got = [r[0] for r in df.select(cut_text("s", runs_ops.MESSAGE_LONGEST_KEPT, runs_ops.MESSAGE_KEEP)).collect()][2:]
    assert got == ["c" * 399, "d" * 397 + ".."]


def test_masking_cascades_and_reverses(spark):
    rules = spark.createDataFrame([(1, "a", "b"), (2, "b", "c")], MASK_RULES_DDL)
    df = spark.createDataFrame([("ab",), (None,)], "t string").withColumn("_r", rules_in_order(rules))
    assert [r[0] for r in df.select(replace_in_order(F.col("t"), F.col("_r"))).collect()] == ["cc", None]
    reverse = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "k", "")], MASK_RULES_DDL)
    values = spark.createDataFrame([("c1", "x", "k")], "cluster_id string, cluster_name string, creator_user_name string")
    assert clusters_ops.unmask_values(values, ["cluster_name", "creator_user_name"], reverse).first()[1:] == ("a", "k")
    masked = clusters_ops.mask_values(values.withColumn("cluster_name", F.lit("k")), ["cluster_name"], reverse)
    assert masked.first().cluster_name == "k"


def _event(cid, minute, kind, autoscale=None, page=1, pos=0):
    size = None if autoscale is None else (None, autoscale)
    return (cid, T0 + minute * MIN, kind, (2, 3, size, None, None), page, pos, FETCHED)


def _timeline_case(spark):
    rows = [
        _event("c", 0, "RUNNING", pos=0), _event("c", 10, "RESIZING", (2, 8), pos=1),
        _event("c", 20, "RESIZING", (4, 16), pos=2), _event("c", 30, "TERMINATING", pos=3),
        _event("c", 210, "RUNNING", pos=4), _event("c", 220, "RUNNING", pos=5),
        _event("c", 220, "RUNNING", pos=5),  # an exact copy of a landed row
        _event("c", 15, "DRIVER_HEALTHY", pos=6),
    ]
    return spark.createDataFrame(rows, RAW_CLUSTER_EVENTS_DDL)


def _minutes(df):
    return [((r.timestamp - T0) // MIN, r.cluster_event_no, r.cluster_state, r.cluster_status_flag,
             r.cluster_min_workers, r.cluster_max_workers) for r in df.orderBy("timestamp", "cluster_event_no").collect()]


def test_timeline_corrected(spark):
    got = _minutes(timeline.cluster_timeline(_timeline_case(spark), bucket_ms=45 * MIN))
    assert got == [
        (0, 1, "RUNNING", True, 0, 0), (10, 2, "RESIZING", True, 2, 8), (20, 3, "RESIZING", True, 4, 16),
        (30, 4, "TERMINATING", False, 4, 16), (90, 5, "TERMINATED", False, 4, 16), (150, 6, "TERMINATED", False, 4, 16),
        (210, 7, "RUNNING", True, 4, 16), (220, 8, "RUNNING", True, 4, 16),
    ]


def test_timeline_compat(spark):
    got = sorted(_minutes(timeline.cluster_timeline_compat(_timeline_case(spark), bucket_ms=45 * MIN)))
    assert len(got) == 11
    fillers = sorted((m, n) for m, n, s, *_ in got if s == "TERMINATED")
    assert fillers == [(90, 5), (90, 6), (150, 6), (150, 7), (210, 8)]
    assert all(flag for m, n, s, flag, *_ in got if s != "TERMINATED")
    assert [b for m, n, s, f, *b in got if m == 30] == [[2, 8]]


def test_uptime_and_idle(spark):
    events = timeline.cluster_timeline(_timeline_case(spark), bucket_ms=45 * MIN)
    end = F.lit(T0 + 300 * MIN)
    rows = timeline.uptime_rows(events, end, bucket_ms=45 * MIN)
    intervals = timeline.uptime_intervals(rows, end, bucket_ms=45 * MIN).orderBy("interval_no").collect()
    assert [(r.interval_no, (r.up_from - T0) // MIN, r.up_to and (r.up_to - T0) // MIN, r.up_minutes) for r in intervals] == [
        (1, 0, 30, 30.0), (2, 210, None, 90.0)]
    runs = spark.createDataFrame(
        [("c", T0 + 5 * MIN, T0 + 15 * MIN), ("c", T0 + 10 * MIN, T0 + 40 * MIN), ("c", T0 + 290 * MIN, None)],
        "job_cluster_id string, job_start_time bigint, job_end_time bigint")
    idle = timeline.idle_time(timeline.uptime_intervals(rows, end, bucket_ms=45 * MIN), runs, end, bucket_ms=45 * MIN).first()
    assert idle.up_hours * 60 == 120 and round(idle.busy_hours * 60, 6) == 35.0


def test_cost_and_sizing(spark):
    def run(name, sku, workers, start, mins, run_id):
        ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (run_id, name, f"c-{run_id}", ms, ms + mins * MIN, float(mins), 0.0, sku, workers)
    raw = [
        run("etl", "A", 2, dt.datetime(2024, 1, 1, 0, 1, 0), 10, 1),
        run("ml", "A", 3, dt.datetime(2024, 1, 1, 0, 15, 59), 20, 2),
        run("etl", "A", 2, dt.datetime(2024, 1, 3, 0, 16, 0), 30, 3),
        run("etl", "Z", 9, dt.datetime(2024, 1, 1, 0, 0, 30), 5, 4),
    ]
    df = spark.createDataFrame(raw, "run_id bigint, job_run_name string, job_cluster_id string, job_start_time bigint, "
                                    "job_end_time bigint, job_execution_duration double, job_setup_duration double, "
                                    "node_type_id string, max_workers int")
    df = df.withColumn("job_start_time_dt", epoch_ms_to_utc("job_start_time")).withColumn(
        "job_end_time_dt", epoch_ms_to_utc("job_end_time")).withColumn("job_id", F.lit("1"))
    runs = df.drop("node_type_id", "max_workers")
    clusters = df.select(F.col("job_cluster_id").alias("cluster_id"), "node_type_id", "max_workers")
    prices = spark.createDataFrame([("A", Decimal("0.6000"), None, None, None)],
                                   "sku string, hourly_price decimal(10,4), hourly_price_reserved_1_year decimal(10,4), "
                                   "hourly_price_reserved_3_year decimal(10,4), hourly_price_spot decimal(10,4)")
    priced = cost.priced_runs(runs, clusters, prices)
    a1 = cost.cost_report(priced, ["node_type_id"], per_worker=False).first()
    assert (a1.total_runtime_mins, a1.avg_runtime_mins, a1.avg_daily_runtime_mins) == (60.0, 20.0, 30.0)
    assert round(a1.total_cost, 9) == 0.6 and round(a1.avg_daily_run_cost, 9) == 0.3
    compat = cost.cost_report(priced, ["node_type_id"], per_worker=False, compat=True).first()
    assert round(compat.total_cost, 9) == 36.0
    a2 = {r.job_run_name: r for r in cost.cost_report(priced, ["node_type_id", "job_run_name"], per_worker=True).collect()}
    assert round(a2["etl"].total_cost, 9) == 0.8 and round(a2["ml"].total_cost, 9) == 0.6
    assert a2["ml"].avg_daily_run_cost is None and a2["etl"].avg_daily_runtime_mins == 20.0
    bucketed = cost.bucket_runs(priced, cost.analysis_begin(runs))
    labels = {r.run_id: (r.diff, r.job_start_datetime_15_min_interval) for r in bucketed.collect()}
    assert labels == {1: (1, dt.datetime(2024, 1, 1, 0, 15)), 2: (15, dt.datetime(2024, 1, 1, 0, 15)),
                      3: (2896, dt.datetime(2024, 1, 3, 0, 30))}
    demand = sorted(tuple(r)[1:] for r in cost.demand_by_bucket(bucketed).collect())
    assert demand == [(dt.datetime(2024, 1, 1, 0, 15), 3, 5, 3), (dt.datetime(2024, 1, 3, 0, 30), 2, 2, 2)]
    assert tuple(cost.sku_sizing(cost.demand_by_bucket(bucketed)).first()) == ("A", 3, 3, 5)
    peak = cost.peak_concurrent_runs(priced).first()
    assert (peak.peak_runs, peak.peak_workers) == (1, 3)  # the two A runs do not overlap


def _cluster(cid, job_tag=None):
    return (cid, cid, "UI", 10, "u", "n", "n", None, None, "RUNNING", 1, 0, "v", 2, None,
            (None, None, None, None, job_tag, None), 1, 0, FETCHED)


def _job(job_id, pinned=None, python=None, cron=None):
    schedule = None if cron is None else (cron, "UTC", "UNPAUSED")
    return (job_id, "u", 1, (f"job{job_id}", pinned, None, python, schedule, 1, 0), 1, 0, FETCHED)


def test_bridge_prefers_the_job_tag(spark):
    clusters = spark.createDataFrame([_cluster("tagged", "1"), _cluster("shared")], RAW_CLUSTERS_DDL)
    jobs = spark.createDataFrame([_job(1), _job(2, pinned="tagged"), _job(3, pinned="shared")], RAW_JOBS_DDL)
    pairs = sorted(tuple(r) for r in links.build_cluster_job_bridge(clusters, jobs).collect())
    assert pairs == [("shared", "3"), ("tagged", "1")]


def _run(run_id, params=None, cluster="k", spec=None, start=100, end=200):
    task = None if params is None else ((None, params), None, None)
    return (run_id, 7, "r", "u", start, end, 1000, 2000, 0, "url", "JOB_RUN", "PERIODIC",
            ("TERMINATED", "SUCCESS", None, None), (cluster, None), (None, spec), task, 1, 0, FETCHED)


def test_tenant_filter_drops_runs_without_jar_parameters(spark):
    runs = spark.createDataFrame([_run(1, ["--tenant", "tenant-x"]), _run(2, None), _run(3, ["Tenant-X"])], RAW_RUNS_DDL)
    assert sorted(r.run_id for r in runs_ops.tenant_runs(runs, "tenant-x").collect()) == [1]
    assert sorted(r.run_id for r in runs_ops.tenant_runs(runs, None).collect()) == [1, 2, 3]


def test_recovered_cluster_and_its_events(spark):
    spec = ("14.3.x", "node-a", 3, None)
    runs = spark.createDataFrame([_run(1, spec=spec, start=100, end=300), _run(2, spec=spec, start=50, end=0)], RAW_RUNS_DDL)
    listed = spark.createDataFrame([], "cluster_id string")
    inferred = clusters_ops.infer_clusters(runs, listed)
    row = inferred.first()
    assert (row.cluster_name, row.min_workers, row.max_workers, row.terminated_time) == ("job-7-run-2", 3, 3, None)
    events = timeline.synthesize_run_events(runs, inferred).collect()
    assert [(e.cluster_event_no, e.cluster_state, e.timestamp) for e in events] == [(1, "RUNNING", 50)]
