"""Quartz firing times on hand-worked expressions, and runs that should have started."""

import datetime as dt

import pytest
from fleetcost.operators.schedules import missed_runs

FIRST, LAST = dt.date(2026, 3, 1), dt.date(2026, 4, 30)


def test_missed_runs(spark):
    hour = 3_600_000
    day = 20_000 * 24 * hour  # a midnight
    schedule = "struct<schedule: struct<quartz_cron_expression: string, timezone_id: string, pause_status: string>>"
    jobs = spark.createDataFrame([
        (1, None, (("0 0 * * * ?", None, None),)), (2, day + 2 * hour + 1, (("0 0 * * * ?", "UTC", "UNPAUSED"),)),
        (3, None, (("0 0 * * * ?", "UTC", "PAUSED"),)), (4, None, (("never", "UTC", None),)), (5, None, None),
        (6, None, (("0 0 0 1 1 ? 2099", "UTC", None),)), (7, None, (("0 0/10 * * * ?", "UTC", None),)),
    ], f"job_id bigint, created_time bigint, settings {schedule}")
    runs = spark.createDataFrame([
        (1, day, "PERIODIC"), (1, day + hour + 15 * 60_000 - 1, "PERIODIC"), (1, day + 2 * hour + 15 * 60_000, "PERIODIC"),
        (1, day + 3 * hour, "ONE_TIME"), (9, day + 5 * hour, "PERIODIC"), (7, day + 11 * 60_000, "PERIODIC"),
    ], "job_id bigint, start_time bigint, trigger string")
    got = {r.job_id: tuple(r)[1:] for r in missed_runs(jobs, runs).collect()}
    assert got == {1: (5, 3, day + 4 * hour), 2: (2, 2, day + 4 * hour), 6: (0, 0, None), 7: (29, 28, day + 280 * 60_000)}
