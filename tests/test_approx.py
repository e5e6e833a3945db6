"""Approximate and sampled jobs against exact, brute-force answers on the sf0.01 tables."""

from __future__ import annotations

import math
import os

from compare import data_dir
from snapload.plans import  quality_jobs
from snapload.sources import lines as L


def _tables():
    return os.path.join(data_dir(), "sf0.01")


def test_sample_size_bounds_and_repeatability(spark):
    t = _tables()
    sample = quality_jobs.sample_lines_per_file(spark, t)
    got = {r[0]: r[1] for r in sample.groupBy("file_name").count().collect()}
    from snapload.sources.tables import all_lines

    data = L.data_lines(all_lines(spark, t))
    sizes = {r[0]: r[1] for r in data.groupBy("file_name").count().collect()}
    for f, n in sizes.items():
        k = got.get(f, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1, (f, k, n)
    assert sample.count() == sample.select("file_name", "line_no").distinct().count()
    again = quality_jobs.sample_lines_per_file(spark, t).repartition(7)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in sample.collect())
    # Sampled lines are the stored lines, unchanged.
    assert sample.join(data, ["file_name", "line_no", "line"], "left_anti").count() == 0
