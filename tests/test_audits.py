"""Completeness counts are right for repeated and missing times, and no task sorts more rows as the table grows."""

import datetime as dt

from sunledger.operators import audits


def test_completeness_sorts_a_bounded_number_of_rows_a_task(spark, monkeypatch):
    """Made-up readings: repeated times, two days of one month, a leap February and a reading without a time."""
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 3, raising=False)
    may, later, feb = dt.datetime(2023, 5, 1, 12), dt.datetime(2023, 5, 31, 23, 59, 59, 1), dt.datetime(2024, 2, 29)
    times = [(1, may), (1, may), (1, may + dt.timedelta(microseconds=1)), (1, later), (1, feb), (2, may), (2, None), (2, None)]
    found = audits.data_completeness(spark.createDataFrame(times, "system_id long, measured_on timestamp_ntz"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "keys=[system_id" in plan and not any("measured_on" in line.split("functions=")[0] for line in plan.splitlines() if "HashAggregate(" in line)
    assert "hashpartitioning(system_id" in plan and ", 3), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 2023, 5, 31, 2, 29, may, later, 3),
        (1, 2024, 2, 29, 1, 28, feb, feb, 1),
        (2, 2023, 5, 31, 1, 30, may, may, 1),
        (2, None, None, None, 0, None, None, None, 1),
    ], key=str)
