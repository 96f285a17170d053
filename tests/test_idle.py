"""Idle stretches and their cost on hand-worked clusters, and against the uptime reports."""

import math

import pytest

from fleetcost.functions.columns import MS_PER_HOUR as H
from fleetcost.operators import idle, timeline
from fleetcost.plans import queries
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(spark):
    # a: up 0-10 h, 2 workers, 4 from hour 6 on; stopped and started at once at 10 h; up to the end at 12 h.  b: never busy.  c: not priced.
    events = [("a", 1, 0, "RUNNING", 2), ("a", 2, 6, "RESIZING", 4), ("a", 3, 10, "TERMINATING", 0), ("a", 4, 10, "RUNNING", 1),
              ("b", 1, 1, "RUNNING", 3), ("b", 2, 2, "TERMINATING", 0), ("c", 1, 0, "RUNNING", 1)]
    rows = spark.createDataFrame([(c, n, t * H, s, w) for c, n, t, s, w in events],
                                 "cluster_id string, cluster_event_no bigint, timestamp bigint, cluster_state string, current_num_workers int")
    runs = spark.createDataFrame([
        (1, "a", 1 * H, 3 * H), (2, "a", 2 * H, 4 * H), (3, "a", 5 * H, 5 * H), (4, "a", 11 * H, None), (5, "d", 0, H), (6, None, 0, H)],
        "run_id bigint, job_cluster_id string, job_start_time bigint, job_end_time bigint")
    clusters = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", "x")], "cluster_id string, node_type_id string")
    prices = spark.createDataFrame([("x", 10.0), ("y", None)], "sku string, hourly_price double")
    end = F.lit(12 * H)
    return idle.usage_segments(timeline.uptime_rows(rows, end), runs, end).checkpoint(), runs, clusters, prices


def test_savings(tables):
    segments, _, clusters, prices = tables
    got = {(r.cluster_id, r.wait_minutes): tuple(r)[2:] for r in idle.autotermination_savings(segments, clusters, prices, [60, 150, 600]).collect()}
    # a is idle from 0 to 1, 4 to 10, and 10 to 11 o'clock; a run without duration breaks nothing.
    assert got == {("a", 60): (1, 5.0, (1 * 2 + 4 * 4) * 10.0), ("a", 150): (1, 3.5, 3.5 * 4 * 10), ("a", 600): (0, 0.0, 0.0),
                   ("b", 60): (0, 0.0, 0.0), ("b", 150): (0, 0.0, 0.0), ("b", 600): (0, 0.0, 0.0),
                   ("c", 60): (1, 11.0, None), ("c", 150): (1, 9.5, None), ("c", 600): (1, 2.0, None)}


def test_reconciliation(spark, tables):
    segments, runs, clusters, prices = tables
    costs = spark.createDataFrame([(1, 7.0), (2, None)], "run_id bigint, run_cost double")
    got = {r.cluster_id: tuple(r)[2:] for r in idle.cost_reconciliation(segments, runs, costs, clusters, prices).collect()}
    assert got == {"a": (7.0, (12 + 16 + 2) * 10.0, (2 + 4 + 16 + 1) * 10.0, True), "b": (0.0, 30.0, 30.0, True),
                   "c": (None, None, None, None), "d": (0.0, None, None, None)}


def test_no_wait_saves_all_idle_time(spark, data_root):
    data = f"{data_root}/sf0.001"
    saved = {r.cluster_id: r.saved_hours for r in queries.autotermination_savings(spark, data, [0]).collect()}
    want = {r.cluster_id: r.idle_hours for r in queries.idle_cluster_time(spark, data).collect()}
    assert saved.keys() == want.keys() and all(math.isclose(saved[c], want[c], abs_tol=1e-6) for c in want)
