"""Filler rows of the timeline against a plain walk through made-up events, and where they are written out."""

import random

import pytest
from pyspark.sql import functions as F

from fleetcost.functions import scan
from fleetcost.operators import timeline

STEP = 10


def _events(spark, seed=3):
    rnd = random.Random(seed)
    rows = [(f"c{rnd.randrange(4)}", rnd.randrange(0, 3000), rnd.choice(["RUNNING", "RESIZING", "TERMINATING"]), i, rnd.randrange(1, 9))
            for i in range(400)]
    df = spark.createDataFrame(rows, "cluster_id string, timestamp bigint, type string, page_no bigint, size int")
    details = "named_struct('current_num_workers', size, 'target_num_workers', size, 'cluster_size', named_struct('autoscale', named_struct('min_workers', size, 'max_workers', size + 1)))"
    return rows, df.select("cluster_id", "timestamp", "type", "page_no", F.lit(0).alias("page_pos"), F.expr(details).alias("details"))


def _walk(rows):
    """Cluster, number, time, state, lower bound and workers of every row, one cluster after another."""
    out = []
    for cluster in sorted({r[0] for r in rows}):
        mine, off, low = [], None, 0
        for _, ts, kind, page, size in sorted((r for r in rows if r[0] == cluster), key=lambda r: (r[1], r[3])):
            low = size if kind == "RESIZING" else low
            if kind == "RUNNING" and off is not None:
                mine += [(t, 1, 0, "TERMINATED", low, 0) for t in range(off + STEP, ts, STEP)]
            off = ts if kind == "TERMINATING" else None if kind == "RUNNING" else off
            mine.append((ts, 0, page, kind, low, 0 if kind == "TERMINATING" else size))
        out += [(cluster, n, r[0], *r[3:]) for n, r in enumerate(sorted(mine), 1)]
    return out


def _found(df):
    columns = ["cluster_id", "cluster_event_no", "timestamp", "cluster_state", "cluster_min_workers", "current_num_workers"]
    return sorted(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize("whole", [0, 100, 10_000])
def test_fillers_equal_a_plain_walk_also_when_resized_while_off(spark, monkeypatch, whole):
    monkeypatch.setattr(scan, "WHOLE_KEY", whole)
    rows, events = _events(spark)
    want = _walk(rows)
    assert _found(timeline.cluster_timeline(events, filler_step_ms=STEP, bucket_ms=170)) == want
    stretches = timeline.timeline_stretches(events, filler_step_ms=STEP, bucket_ms=170)
    assert _found(timeline.events_of(stretches, most_fillers=0)) == [r for r in want if r[3] != "TERMINATED"]


def test_fillers_are_written_out_after_the_last_shuffle(spark):
    plan = timeline.cluster_timeline(_events(spark)[1])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")


def test_scans_of_one_timeline_write_its_rows_down_once(spark, monkeypatch):
    written = []
    store = scan.stored_copy
    monkeypatch.setattr(scan, "stored_copy", lambda df, label: written.append(label) or store(df, label))
    stretches = timeline.timeline_stretches(_events(spark)[1])
    rows = timeline.uptime_rows(timeline.events_of(stretches, "_b", most_fillers=0), F.lit(3000))
    timeline.uptime_intervals(rows, F.lit(3000))
    assert written.count("scan") == 0  # not even once: they come straight from the landed table
