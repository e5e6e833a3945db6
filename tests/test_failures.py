"""A load that fails in the middle: live data untouched, failure recorded, retry clean."""

from __future__ import annotations

import argparse
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from snapload import run
from test_run_cli import ALT_LINES, MEMBER_LINES, _settings


def _write(path: str, lines: list[str]) -> None:
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _loader(spark, root: str, db: str):
    args = argparse.Namespace(
        settings=f"{root}/settings", landing=f"file://{root}/landing", state=f"file://{root}/state",
        database=db, owner="ENROLL", jdbc_url=None, jdbc_driver=None, batch_size=1000, write_partitions=None,
    )
    return run.build_loader(spark, args)


def test_failed_write_keeps_live_table_and_retries_cleanly(spark):
    root = tempfile.mkdtemp(prefix="fail-", dir="/tmp")
    inbound = f"{root}/landing/inbound"
    os.makedirs(inbound)
    _write(f"{inbound}/member.20260101.gz", MEMBER_LINES)
    _write(f"{inbound}/member_alt_id.20260101.gz", ALT_LINES)
    _settings(spark, f"{root}/settings", with_missing_feed=False)

    first = _loader(spark, root, "fail_db")
    results = first.load_all()
    assert all(r.success == "Y" for r in results)
    first.publish(results)
    live = spark.table("fail_db.MEMBER")
    before = sorted(tuple(r) for r in live.collect())

    # Made-up corrupt file: the newest member file is not gzip at all.
    with open(f"{inbound}/member.20260102.gz", "wb") as f:
        f.write(b"this is not a gzip stream\n" * 50)
    _write(f"{inbound}/member_alt_id.20260102.gz", ALT_LINES + ["000000009,MBI,M9"])

    second = _loader(spark, root, "fail_db")
    outcome = {r.feed: r for r in second.load_all()}
    assert outcome["member"].success == "N" and outcome["member"].target_table == "MEMBER_B"
    assert outcome["member_alt_id"].success == "Y"  # the other feed still loads
    assert sorted(tuple(r) for r in spark.table("fail_db.MEMBER").collect()) == before

    hist = second.history().where(F.col("file_name") == "member.20260102.gz").collect()
    assert [(r["table_name"], r["success"]) for r in hist] == [("MEMBER_B", "N")]

    # The file is fixed; a resume reloads only what has not loaded yet, once.
    _write(f"{inbound}/member.20260102.gz", MEMBER_LINES + [MEMBER_LINES[0].replace("000000001", "000000005")])
    third = _loader(spark, root, "fail_db")
    actions = {r["feed"]: (r["action"], r["rows_loaded"]) for r in third.resume().collect()}
    assert actions["member"] == ("load", 3)
    assert actions["member_alt_id"][0] == "skip"
    assert spark.table("fail_db.MEMBER_B").count() == 3
    again = {r["feed"]: r["action"] for r in _loader(spark, root, "fail_db").resume().collect()}
    assert again == {"member": "skip", "member_alt_id": "skip"}
    assert spark.table("fail_db.MEMBER_B").count() == 3


def test_archive_rerun_leaves_one_copy_per_partition(spark):
    from compare import data_dir
    from snapload.plans.snapshot_jobs import snapshot_archive_write

    tables = os.path.join(data_dir(), "odd")
    archive = os.path.join(tempfile.mkdtemp(prefix="archive-", dir="/tmp"), "archive")
    once = sorted(tuple(r) for r in snapshot_archive_write(spark, tables, archive).collect())
    twice = sorted(tuple(r) for r in snapshot_archive_write(spark, tables, archive).collect())
    assert once == twice and len(once) > 0
