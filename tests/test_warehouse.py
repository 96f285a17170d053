"""Loads that share a warehouse folder build on each other, and repeating one changes nothing."""

import pytest
from pyspark.sql import functions as F

from fleetcost.functions.masking import replace_in_order, rules_in_order
from fleetcost.plans import loads
from fleetcost.plans.fleet import Fleet
from fleetcost.plans.warehouse import TABLES, Warehouse, refresh_warehouse


@pytest.mark.parametrize("name", [
    "load_clusters", "load_jobs", "load_job_runs", "load_sku_prices", "materialize_cost_analysis", "build_and_store_bridge",
    "store_inferred_clusters", "store_inferred_jobs", "store_run_events"])
def test_a_repeated_load_leaves_the_same_table(spark, data_root, tmp_path, name):
    load = getattr(loads, name)
    first = load(spark, f"{data_root}/sf0.001", warehouse=str(tmp_path / "w"))
    before = sorted(map(str, first.collect()))
    again = load(spark, f"{data_root}/sf0.001", warehouse=str(tmp_path / "w"))
    assert before and sorted(map(str, again.collect())) == before


def test_large_dictionaries_mask(spark):
    rules = spark.range(120_000).selectExpr("int(id) ord", "concat('name', id, ';') plain", "'x' masked")
    text = spark.range(1).select(F.lit("name7; name119999; name120000;").alias("t"))
    assert text.withColumn("rules", rules_in_order(rules)).select(replace_in_order(F.col("t"), F.col("rules"))).first()[0] == "x x name120000;"


def test_refreshes_build_on_each_other(spark, data_root, tmp_path):
    data, root = f"{data_root}/sf0.001", str(tmp_path / "w")
    refresh_warehouse(spark, data, warehouse=root)
    house, fleet = Warehouse(spark, root), Fleet.from_dir(spark, data)
    keys = {"clusters": ["cluster_id"], "jobs": ["job_id"], "jobs_run": ["run_id", "job_result_state"], "cost_analysis": ["run_id"],
            "cluster_jobs": ["cluster_id", "job_id"], "sku_price": ["sku"], "cluster_events": ["cluster_id", "cluster_event_no", "timestamp"]}
    found = lambda: {name: sorted(map(str, house.table(name).select(*key).collect())) for name, key in keys.items()}
    before = found()
    assert before == {name: sorted(map(str, TABLES[name](fleet).select(*key).collect())) for name, key in keys.items()}
    house.refresh({name: fleet.raw(name) for name in ("raw_clusters", "raw_jobs", "raw_runs", "raw_cluster_events", "sku_prices")})
    assert found() == before
    assert all(len(list(table.iterdir())) <= 2 for table in (tmp_path / "w").iterdir())
