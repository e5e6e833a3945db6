"""Counting the values of all columns keeps no texts in memory."""

from __future__ import annotations

from snapload.plans.quality_jobs import snapshot_value_drift


def test_values_are_counted_by_numbers_only(spark, sf001):
    plan = snapshot_value_drift(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    counts = [line for line in plan.splitlines() if "Aggregate" in line and "count(1)" in line]
    assert counts and not any("file_name" in line or "column_name" in line for line in counts)
