"""The bucketed ordered scan against plain per-key windows on made-up rows with a hot key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetcost.functions import scan
from fleetcost.functions.scan import global_positions, in_buckets, ordered_scan


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(40)}"
        value = None if rnd.random() < 0.3 else rnd.randrange(-5, 20)
        out.append((key, rnd.randrange(0, 100_000), i, value))
    return out


@pytest.mark.parametrize("whole", [0, 50, 10_000])
def test_ordered_scan_equals_plain_windows(spark, monkeypatch, whole):
    monkeypatch.setattr(scan, "WHOLE_KEY", whole)
    df = spark.createDataFrame(_rows(), "k string, ts bigint, seq int, v int")
    order = [F.col("ts"), F.col("seq")]
    scanned = ordered_scan(
        df, ["k"], F.floor(F.col("ts") / F.lit(997)), order,
        index="idx",
        sums=[("s", F.col("v"))],
        lasts=[("last", F.col("v"))],
        last_befores=[("prev", F.col("v"))],
        first_befores=[("first", F.when(F.col("v") > 10, F.col("v")))],
        maxes=[("mx", F.col("v"))],
        max_befores=[("mxb", F.col("v"))],
        leads=[("nxt", F.col("ts"))],
        nexts=[("after", F.col("v"))],
    )
    w = Window.partitionBy("k").orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "k", "ts", "seq",
        F.row_number().over(w).alias("idx"),
        F.coalesce(F.sum("v").over(upto), F.lit(0)).alias("s"),
        F.last("v", True).over(upto).alias("last"),
        F.last("v", True).over(before).alias("prev"),
        F.first(F.when(F.col("v") > 10, F.col("v")), True).over(before).alias("first"),
        F.max("v").over(upto).alias("mx"),
        F.max("v").over(before).alias("mxb"),
        F.lead("ts").over(w).alias("nxt"),
        F.first("v", True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("after"),
    )
    cols = ["k", "ts", "seq", "idx", "s", "last", "prev", "first", "mx", "mxb", "nxt", "after"]
    got = sorted(tuple(r) for r in scanned.select(*cols).collect())
    want = sorted(tuple(r) for r in plain.select(*cols).collect())
    assert got == want


def test_only_busy_keys_are_split(spark, monkeypatch):
    monkeypatch.setattr(scan, "WHOLE_KEY", 50)
    df = spark.createDataFrame(_rows(), "k string, ts bigint, seq int, v int")
    known = spark.createDataFrame([("hot",), ("k1",), ("k2",), ("k1",), ("absent",)], "k string")
    grouped = in_buckets(df, ["k"], F.floor(F.col("ts") / F.lit(997)), known)
    got = {r.k: (r.n, r.groups) for r in grouped.groupBy("k").agg(F.count("*").alias("n"), F.count_distinct("_b").alias("groups")).collect()}
    rows = {r.k: r.n for r in df.groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert got.keys() == {"hot", "k1", "k2"} and all(n == rows[k] for k, (n, _) in got.items())
    assert got["hot"][1] > 90 and got["k1"][1] == got["k2"][1] == 1


def test_repetitive_rows_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(scan, "WHOLE_KEY", 50)
    monkeypatch.setattr(scan, "TASK_ROWS", 200)
    df = spark.range(6000).selectExpr("id % 300 AS k", "id AS ts")
    known = df.select("k").distinct()
    for key_filter, counted in ((None, None), (known, None), (known, df)):
        grouped = in_buckets(df, ["k"], F.floor(F.col("ts") / F.lit(997)), key_filter, counted)
        tasks = [r.n for r in grouped.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
        assert sum(tasks) == 6000 and max(tasks) < 600


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(2000, seed=3), "k string, ts bigint, seq int, v int").repartition(5)
    got = [(r.position, r.ts, r.seq) for r in global_positions(df, [F.col("ts"), F.col("seq")]).collect()]
    got.sort()
    assert [p for p, _, _ in got] == list(range(1, 2001))
    assert [(t, s) for _, t, s in got] == sorted((t, s) for _, t, s in got)


@pytest.mark.parametrize("conf", [
    {}, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}])
def test_global_positions_keep_every_row_however_partitions_fall(spark, conf):
    """Wide rows in many partitions, which adaptive execution merges by their size."""
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = spark.range(60_000).selectExpr("id", "(id * 7919) % 60000 AS place", "repeat(string(id), 20 * int(id % 3)) AS payload")
        got = global_positions(df.repartition(40), ["place"])
        assert got.where("position != place + 1").count() == 0
        assert got.agg(F.count("*"), F.count_distinct("position")).first() == (60_000, 60_000)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
