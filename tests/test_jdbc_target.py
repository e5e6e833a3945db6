"""Loads and publishing through a JDBC target (in-memory embedded Derby)."""

from __future__ import annotations

import gzip
import os
import tempfile
import uuid

from snapload import run
from test_run_cli import ALT_LINES, MEMBER_LINES, _settings

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _write(path: str, lines: list[str]) -> None:
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_three_runs_alternate_tables_and_views(spark):
    root = tempfile.mkdtemp(prefix="jdbc-", dir="/tmp")
    inbound = f"{root}/landing/inbound"
    os.makedirs(inbound)
    _settings(spark, f"{root}/settings", with_missing_feed=False)
    url = f"jdbc:derby:memory:feeds_{uuid.uuid4().hex[:8]};create=true"
    args = ["--settings", f"{root}/settings", "--landing", f"file://{root}/landing",
            "--state", f"file://{root}/state", "--jdbc-url", url, "--jdbc-driver", DERBY,
            "--drop-create-views", "--batch-size", "2", "--write-partitions", "2", "--publish"]
    want_tables = ["MEMBER_A", "MEMBER_B", "MEMBER_A"]
    for day, table in enumerate(want_tables, start=1):
        # Each day adds one more made-up member row to the snapshot.
        extra = [MEMBER_LINES[0].replace("000000001", f"10000000{day}")]
        _write(f"{inbound}/member.2026010{day}.gz", MEMBER_LINES + extra * day)
        _write(f"{inbound}/member_alt_id.2026010{day}.gz", ALT_LINES)
        loader = run.build_loader(spark, run.parse_args(args))
        results = loader.load_all()
        assert [(r.target_table, r.rows_loaded) for r in results if r.feed == "member"] == [(table, 2 + day)]
        assert all(r.success == "Y" and r.rows_loaded for r in results)
        loader.publish(results)
        props = {"driver": DERBY}
        view = spark.read.jdbc(url, "MEMBER", properties=props)
        assert view.count() == 2 + day  # the view serves the snapshot just loaded
        assert spark.read.jdbc(url, table, properties=props).count() == 2 + day
    # The table loaded on day 2 still holds day 2's snapshot (not live, untouched by day 3).
    assert spark.read.jdbc(url, "MEMBER_B", properties={"driver": DERBY}).count() == 4
    # A fourth run from the command line reloads the newest snapshot into the standby.
    assert run.main(args) == 0
    assert spark.read.jdbc(url, "MEMBER_B", properties={"driver": DERBY}).count() == 5
