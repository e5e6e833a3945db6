"""Snapshot and quality jobs on days with two files and on files without data."""

from __future__ import annotations

import os
import tempfile

import pytest

from snapload.plans import quality_jobs, snapshot_jobs


def _tables(spark) -> str:
    """Made-up feed lines: a day sent twice, then a file of blank lines only."""
    root = tempfile.mkdtemp(prefix="snapshots-", dir="/tmp")
    line = "1,G1,Lee,{},0,,COMMERCIAL,19800101,,20200101,20210101"
    rows = [("member.20260101.gz", 1, line.format("Ann")), ("member.20260102.a.gz", 1, line.format("Bo")),
            ("member.20260102.b.gz", 1, line.format("Cy")), ("member.20260102.b.gz", 2, line.format("Cy")),
            ("member.20260103.gz", 1, "  "), ("member.20260104.gz", 1, line.format("Cy"))]
    for name, data in (("member_lines", rows), ("alt_id_lines", []), ("coverage_lines", [])):
        spark.createDataFrame(data, "file_name string, line_no long, line string").write.parquet(f"{root}/{name}.parquet")
    return root


def test_the_last_file_of_a_day_is_merged(spark):
    root = _tables(spark)
    history = snapshot_jobs.member_history_scd2(spark, root).orderBy("valid_from").collect()
    assert [(r["given_name"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day) for r in history] == [
        ("Ann", 1, 2), ("Cy", 2, 3), ("Cy", 4, None)]
    assert [(r["given_name"], r["last_seen"].day) for r in snapshot_jobs.member_current_upsert(spark, root).collect()] == [("Cy", 4)]


@pytest.mark.parametrize("merge", [snapshot_jobs.member_history_scd2, snapshot_jobs.member_current_upsert])
def test_merging_again_changes_nothing(spark, merge):
    tables, table = _tables(spark), tempfile.mkdtemp(prefix="merged-", dir="/tmp")
    lines = spark.read.parquet(f"{tables}/member_lines.parquet")

    def only(name: str, files: str) -> str:
        lines.where(files).write.parquet(f"{table}/{name}/member_lines.parquet")
        return f"{table}/{name}"

    want = sorted(map(repr, merge(spark, tables).collect()))
    merge(spark, only("first", "file_name < 'member.20260103'"), f"{table}/t").collect()
    assert sorted(map(repr, merge(spark, tables, f"{table}/t").collect())) == want
    for again in (tables, only("older", "file_name < 'member.20260102'")):
        assert sorted(map(repr, merge(spark, again, f"{table}/t").collect())) == want
    # A merge cut short has files but no mark of success.
    os.rename(f"{table}/t/through=2026-01-04/_SUCCESS", f"{table}/marked")
    assert sorted(map(repr, merge(spark, tables, f"{table}/t").collect())) == want
    assert os.path.exists(f"{table}/t/through=2026-01-04/_SUCCESS")


def test_files_without_data_rows_are_counted(spark):
    root = _tables(spark)
    trend = quality_jobs.snapshot_volume_trend(spark, root).orderBy("file_name").collect()
    assert [(r["data_rows"], r["prev_rows"], r["change_pct"]) for r in trend] == [
        (1, None, None), (1, 1, 0.0), (2, 1, 100.0), (0, 2, -100.0), (1, 0, None)]
    blank = "file_name = 'member.20260103.gz'"
    dates = quality_jobs.date_field_quality(spark, root).where(blank).collect()
    assert [tuple(r)[2:] for r in dates] == [(0, 0, 0, 0)] * 3
    assert {r["nulls"] for r in quality_jobs.required_field_nulls(spark, root).where(blank).collect()} == {0}
