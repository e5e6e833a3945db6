"""Streaming ingest of landed files on a small landing area, across a restart."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import tempfile

import pandas as pd

from snapload.feeds import read_specs
from snapload.sources.tables import read_table
from snapload.streaming.ingest import arrival_notices, ingest_table, ingested_files, start_landing_ingest
from test_run_cli import ALT_LINES, MEMBER_LINES, _settings


def _gz(path: str, lines: list[str]) -> int:
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return os.path.getsize(path)


def _notice(folder: str, i: int, rows: list[tuple]) -> None:
    df = pd.DataFrame(rows, columns=["directory", "file_name", "size_bytes", "modified_at"])
    path = os.path.join(folder, f"notice-{i:03d}.parquet")
    df.to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


def test_each_file_ingested_once_across_restart(spark):
    root = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    inbound = f"{root}/landing/inbound"
    os.makedirs(inbound)
    notices = f"{root}/notices"
    os.makedirs(notices)
    _settings(spark, f"{root}/settings", with_missing_feed=False)
    specs = read_specs(read_table(spark, f"{root}/settings", "feed_specs"))
    t = dt.datetime(2026, 1, 2, 6, 0)
    # Made-up landing: two member files, an alternate-ID file, a zero-byte
    # member file, a decoy name and a file in another directory.
    s1 = _gz(f"{inbound}/member.20260101.gz", MEMBER_LINES)
    s2 = _gz(f"{inbound}/member_alt_id.20260101.gz", ALT_LINES)
    open(f"{inbound}/member.20260103.gz", "wb").close()
    _notice(notices, 0, [("inbound", "member.20260101.gz", s1, t),
                         ("inbound", "member.20260101.gz.md5", 32, t),
                         ("inbound/archive", "member.20251231.gz", 10, t)])
    state = f"{root}/state"
    start_landing_ingest(spark, specs, arrival_notices(spark, notices, 1), f"{root}/landing", state).awaitTermination()
    assert {r["file_name"]: r["rows_ingested"] for r in ingested_files(spark, state).collect()} == {
        "member.20260101.gz": 2}

    # After a stop: the alternate-ID file, an empty member file, a late older
    # member file, and a repeated notice for a file already ingested.
    s0 = _gz(f"{inbound}/member.20251230.gz", MEMBER_LINES[:1])
    _notice(notices, 1, [("inbound", "member_alt_id.20260101.gz", s2, t),
                         ("inbound", "member.20260103.gz", 0, t)])
    _notice(notices, 2, [("inbound", "member.20251230.gz", s0, t),
                         ("inbound", "member.20260101.gz", s1, t)])
    start_landing_ingest(spark, specs, arrival_notices(spark, notices, 1), f"{root}/landing", state).awaitTermination()
    got = {r["file_name"]: (r["feed"], r["rows_ingested"]) for r in ingested_files(spark, state).collect()}
    assert got == {
        "member.20260101.gz": ("member", 2),
        "member_alt_id.20260101.gz": ("member_alt_id", 3),
        "member.20260103.gz": ("member", 0),
        "member.20251230.gz": ("member", 1),
    }

    # A file announced before it is there waits, and is loaded with the next notice of any file.
    _notice(notices, 3, [("inbound", "member.20260104.gz", 99, t), ("inbound", "member.20260105.gz", 99, t)])
    start_landing_ingest(spark, specs, arrival_notices(spark, notices, 1), f"{root}/landing", state).awaitTermination()
    assert {r["file_name"] for r in ingested_files(spark, state).collect()} == set(got)
    _gz(f"{inbound}/member.20260104.gz", MEMBER_LINES)
    _notice(notices, 4, [("inbound", "member.20260105.gz", 99, t)])
    start_landing_ingest(spark, specs, arrival_notices(spark, notices, 1), f"{root}/landing", state).awaitTermination()
    late = {r["file_name"]: r["rows_ingested"] for r in ingested_files(spark, state).collect()}
    assert late == {n: rows for n, (_, rows) in got.items()} | {"member.20260104.gz": 2}
    members = ingest_table(spark, state, "member").where("file_name < 'member.20260104'")
    assert members.groupBy("file_name").count().count() == 2  # no file appended twice
    assert members.count() == 3
