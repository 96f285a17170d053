"""fleetcost: compute-fleet usage and cost analytics on Spark.

The package turns landed API payloads of a compute fleet (cluster listings, job
definitions, job-run pages and cluster events) into curated tables, rebuilds each
cluster's uptime and size over time, and reports runtime, spend and peak worker
demand per VM type, job, tenant and user.

Layout:
    sources/    reading landed pages, the price list and the table store
    functions/  column expressions (time, text, cron, masking) and ordered scans
    operators/  DataFrame operators, one module per subject
    plans/      the curated fleet model and the named queries built on it
    streaming/  Structured Streaming versions of the loads and reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
