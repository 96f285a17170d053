"""Declared schemas of the landed payloads and the curated tables.

Landed rows keep the API's field names and nesting.  Every landed row also
carries ``page_no`` (one value per landed page), ``page_pos`` (position in the
page's array) and ``fetched_at`` (landing instant, UTC).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

PAGE_COLUMNS = "page_no BIGINT, page_pos INT, fetched_at TIMESTAMP"

RAW_CLUSTERS_DDL = (
    "cluster_id STRING, cluster_name STRING, cluster_source STRING, autotermination_minutes INT, "
    "creator_user_name STRING, node_type_id STRING, driver_node_type_id STRING, "
    "azure_attributes STRUCT<spot_bid_max_price: DOUBLE, availability: STRING, first_on_demand: INT>, "
    "runtime_engine STRING, state STRING, start_time BIGINT, terminated_time BIGINT, "
    "spark_version STRING, num_workers INT, autoscale STRUCT<min_workers: INT, max_workers: INT>, "
    "default_tags STRUCT<Vendor: STRING, Creator: STRING, ClusterName: STRING, ClusterId: STRING, "
    "JobId: STRING, RunName: STRING>, " + PAGE_COLUMNS
)

RAW_JOBS_DDL = (
    "job_id BIGINT, creator_user_name STRING, created_time BIGINT, "
    "settings STRUCT<name: STRING, existing_cluster_id: STRING, new_cluster: STRING, "
    "spark_python_task: STRING, schedule: STRUCT<quartz_cron_expression: STRING, "
    "timezone_id: STRING, pause_status: STRING>, max_concurrent_runs: INT, timeout_seconds: INT>, "
    + PAGE_COLUMNS
)

RAW_RUNS_DDL = (
    "run_id BIGINT, job_id BIGINT, run_name STRING, creator_user_name STRING, start_time BIGINT, "
    "end_time BIGINT, setup_duration BIGINT, execution_duration BIGINT, cleanup_duration BIGINT, "
    "run_page_url STRING, run_type STRING, trigger STRING, "
    "state STRUCT<life_cycle_state: STRING, result_state: STRING, state_message: STRING, "
    "user_cancelled_or_timeout: BOOLEAN>, "
    "cluster_instance STRUCT<cluster_id: STRING, spark_context_id: STRING>, "
    "cluster_spec STRUCT<existing_cluster_id: STRING, new_cluster: STRUCT<spark_version: STRING, "
    "node_type_id: STRING, num_workers: INT, autoscale: STRUCT<min_workers: INT, max_workers: INT>>>, "
    "task STRUCT<spark_jar_task: STRUCT<main_class_name: STRING, parameters: ARRAY<STRING>>, "
    "spark_python_task: STRUCT<python_file: STRING, parameters: ARRAY<STRING>>, "
    "notebook_task: STRUCT<notebook_path: STRING>>, " + PAGE_COLUMNS
)

RAW_CLUSTER_EVENTS_DDL = (
    "cluster_id STRING, timestamp BIGINT, type STRING, "
    "details STRUCT<current_num_workers: INT, target_num_workers: INT, "
    "cluster_size: STRUCT<num_workers: INT, autoscale: STRUCT<min_workers: INT, max_workers: INT>>, "
    "reason: STRUCT<code: STRING, type: STRING>, user: STRING>, " + PAGE_COLUMNS
)

SKU_PRICES_DDL = (
    "sku STRING, hourly_price DECIMAL(10,4), version INT, series STRING, v_cpu INT, ram_gb INT, "
    "temporary_storage_gb INT, hourly_price_reserved_1_year DECIMAL(10,4), "
    "hourly_price_reserved_3_year DECIMAL(10,4), hourly_price_spot DECIMAL(10,4), os STRING, "
    "region STRING"
)

MASK_RULES_DDL = "ord INT, plain STRING, masked STRING"

RAW_DDL = {
    "raw_clusters": RAW_CLUSTERS_DDL,
    "raw_jobs": RAW_JOBS_DDL,
    "raw_runs": RAW_RUNS_DDL,
    "raw_cluster_events": RAW_CLUSTER_EVENTS_DDL,
    "sku_prices": SKU_PRICES_DDL,
    "mask_rules": MASK_RULES_DDL,
}

# Curated table columns, in table order.
CLUSTER_COLUMNS = [
    "cluster_id", "cluster_name", "cluster_source", "autotermination_minutes",
    "creator_user_name", "node_type_id", "driver_node_type_id", "spot_bid_max_price",
    "runtime_engine", "state", "start_time", "terminated_time", "spark_version",
    "min_workers", "max_workers", "existing_cluster",
]

JOB_COLUMNS = [
    "job_id", "job_name", "existing_cluster_id", "job_created_time", "job_creator_user_name",
    "pause_status", "quartz_cron_expression", "schedule_desc", "schedule_day_of_week",
    "schedule_hour_of_day", "schedule_min_of_hour",
]

RUN_COLUMNS = [
    "run_event_no", "job_id", "run_id", "job_run_name", "job_cluster_id", "job_start_time",
    "job_start_time_dt", "job_end_time", "job_end_time_dt", "job_execution_duration",
    "job_setup_duration", "job_result_state", "job_life_cycle_state", "job_state_message",
    "job_user_cancelled_or_timeout", "job_run_page_url", "job_run_type", "job_is_running",
]

EVENT_COLUMNS = [
    "cluster_event_no", "cluster_id", "timestamp", "timestamp_dt", "cluster_state",
    "cluster_status_flag", "cluster_min_workers", "cluster_max_workers",
    "current_num_workers", "target_num_workers",
]

PRICE_COLUMNS = [
    "sku", "hourly_price", "version", "series", "v_cpu", "ram_gb", "temporary_storage_gb",
    "hourly_price_reserved_1_year", "hourly_price_reserved_3_year", "hourly_price_spot",
    "os", "region",
]

COST_ANALYSIS_COLUMNS = [
    "run_id", "job_run_name", "node_type_id", "job_start_time_dt", "diff", "diff_round_up",
    "job_start_datetime_15_min_interval", "max_workers",
]


def struct_type(ddl: str) -> StructType:
    """Parse a column list in Spark DDL into a StructType."""
    return StructType.fromDDL(ddl)


def envelope_ddl(array_field: str, element_ddl: str) -> str:
    """Schema of one landed page: the API's array of elements plus page bookkeeping.

    ``element_ddl`` is one of the raw schemas; its page columns are moved to the
    envelope, because a page is landed as a whole.
    """
    element = element_ddl.replace(", " + PAGE_COLUMNS, "")
    return f"{array_field} ARRAY<STRUCT<{_colon_fields(element)}>>, page_no BIGINT, fetched_at TIMESTAMP"


def _colon_fields(ddl: str) -> str:
    # Top-level "name TYPE" pairs become "name: TYPE" inside a STRUCT<...>.
    depth, out, token = 0, [], ""
    for ch in ddl:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(token.strip())
            token = ""
        else:
            token += ch
    if token.strip():
        out.append(token.strip())
    return ", ".join(name + ": " + rest for name, rest in (t.split(" ", 1) for t in out))
