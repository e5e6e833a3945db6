"""Physical plans of the table jobs: JVM-side expressions and pushed-down file filters."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from snapload.plans.snapshot_jobs import keyed_snapshots


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class _FittedWeights:
    """Stands in for a fitted pipeline: only the weights are read."""

    def __init__(self, n: int):
        import numpy as np

        class _LR:
            intercept = -1.0
            coefficients = type("V", (), {"toArray": staticmethod(lambda: np.ones(n))})

        self.stages = [None, _LR()]


def test_file_filter_reaches_the_scan(spark):
    rows = keyed_snapshots(spark, os.path.join(data_dir(), "sf0.001"), "member", "member_key")
    text = plan_text(rows.where(F.col("file_name") == "member.20261203.gz"))
    assert "EqualTo(file_name,member.20261203.gz)" in text
