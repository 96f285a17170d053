"""What a streamed batch of run pages is loaded from."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from fleetcost.schemas import RAW_RUNS_DDL
from fleetcost.streaming.runs import ingest_runs, read_run_pages


def test_a_batch_is_loaded_from_a_written_copy_of_its_latest_snapshots(spark, tmp_path):
    empty = spark.createDataFrame([], RAW_RUNS_DDL)
    # Three listings of the same two runs, made up for the test.
    made_up = {"run_id": F.col("id") % 2, "page_no": F.col("id"), "page_pos": F.lit(0), "fetched_at": F.timestamp_seconds("id")}
    rows = spark.range(6).select(*[made_up.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema])
    rows.write.parquet(f"{tmp_path}/landing")
    seen = []

    def load(fleet, batch_id):
        runs = fleet.raw("raw_runs")
        seen.append((batch_id, runs.is_cached, len(runs.inputFiles()) > 0, sorted((r.run_id, r.page_no) for r in runs.collect())))

    pages = read_run_pages(spark, f"{tmp_path}/landing", 100)
    ingest_runs(pages, SimpleNamespace(spark=spark, load_runs=load), {}, f"{tmp_path}/checkpoint").awaitTermination()
    assert seen == [("000000000", False, True, [(0, 4), (1, 5)])]
