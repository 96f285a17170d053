"""Stored loads: the same tables from one load, two batches, a repeated load or a resumed one."""

from pyspark.sql import functions as F

from fleetcost.plans import loads
from fleetcost.plans.fleet import Fleet
from fleetcost.plans.loads import FleetStore
from fleetcost.schemas import RUN_COLUMNS
from tests.frames import diff, same_rows, spark_rows

VALUES = [c for c in RUN_COLUMNS if c != "run_event_no"]


def _numbers_are_distinct_and_positive(df):
    stats = df.agg(F.count("run_event_no"), F.count_distinct("run_event_no"), F.min("run_event_no")).first()
    assert stats[0] == stats[1] == df.count() and stats[2] >= 1


def test_full_load_equals_curated_runs(spark, data_root):
    data = f"{data_root}/sf0.001"
    stored = loads.load_job_runs(spark, data)
    _, got = spark_rows(stored, VALUES)
    _, want = spark_rows(Fleet.from_dir(spark, data).run_rows, VALUES)
    assert same_rows(got, want), diff(got, want)
    _numbers_are_distinct_and_positive(stored)


def test_incremental_load_equals_full_load(spark, data_root):
    data = f"{data_root}/odd"
    _, got = spark_rows(loads.incremental_run_load(spark, data), VALUES)
    _, want = spark_rows(Fleet.from_dir(spark, data).run_rows, VALUES)
    assert same_rows(got, want), diff(got, want)


def test_repeated_and_resumed_loads_change_nothing(spark, data_root):
    fleet = Fleet.from_dir(spark, f"{data_root}/sf0.001")
    store = FleetStore.fresh(spark, "repeat")
    store.load_clusters(fleet.raw("raw_clusters"))
    store.load_jobs(fleet.raw("raw_jobs"))
    first = spark_rows(store.load_runs(fleet, batch_id="000000001"))[1]
    clusters = store.clusters().count()
    # The same batch delivered again, and the same pages loaded once more.
    again = spark_rows(store.load_runs(fleet, batch_id="000000001"))[1]
    more = spark_rows(store.load_runs(fleet))[1]
    assert same_rows(first, again) and same_rows(first, more)
    assert store.clusters().count() == clusters
    listed = spark_rows(store.load_clusters(fleet.raw("raw_clusters")))[1]
    assert same_rows(listed, spark_rows(store.load_clusters(fleet.raw("raw_clusters")))[1])


def test_second_batch_numbers_continue(spark, data_root):
    fleet = Fleet.from_dir(spark, f"{data_root}/sf0.001")
    raw = fleet.raw("raw_runs")
    cut = raw.select(F.percentile_approx("fetched_at", 0.5)).first()[0]
    store = FleetStore.fresh(spark, "numbers")
    first = store.load_runs(Fleet(spark, {**fleet.tables, "raw_runs": raw.where(F.col("fetched_at") < cut)}))
    top = first.agg(F.max("run_event_no")).first()[0]
    kept = {r.run_id: r.run_event_no for r in first.collect()}
    second = store.load_runs(Fleet(spark, {**fleet.tables, "raw_runs": raw.where(F.col("fetched_at") >= cut)}))
    for r in second.collect():
        if r.run_id in kept:
            assert r.run_event_no == kept[r.run_id]
        else:
            assert r.run_event_no > top
    _numbers_are_distinct_and_positive(second)


def test_prices_quarantine_conflicting_skus(spark, data_root):
    accepted = loads.load_sku_prices(spark, f"{data_root}/sf0.001")
    skus = [r.sku for r in accepted.collect()]
    assert len(skus) == len(set(skus)) and all(s == s.strip() for s in skus)
