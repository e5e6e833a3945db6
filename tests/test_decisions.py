"""Deliberate load behaviour: date patterns, failed truncates, recorded failures, messages."""

from __future__ import annotations

import argparse
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from snapload import run
from snapload.feeds import check_date_format
from snapload.functions import dialect as D
from snapload.operators import history as H
from test_run_cli import ALT_LINES, MEMBER_LINES, _settings


def test_minutes_pattern_is_refused_and_months_parse(spark):
    with pytest.raises(ValueError):
        check_date_format("yyyymmdd")  # minutes, not months
    assert check_date_format("yyyyMMdd") == "yyyyMMdd"
    df = spark.createDataFrame([("20190723",), ("20190230",), ("2019-07-23",), ("00000000",)], "t string")
    got = [r[0] for r in df.select(D.strict_date(F.col("t"))).collect()]
    assert [str(v) if v else None for v in got] == ["2019-07-23", None, None, None]


def test_success_message_spelling():
    assert H.COMPLETED == "Load Completed successfully"


def _area():
    root = tempfile.mkdtemp(prefix="decide-", dir="/tmp")
    os.makedirs(f"{root}/landing/inbound")
    for name, lines in (("member.20260101.gz", MEMBER_LINES), ("member_alt_id.20260101.gz", ALT_LINES)):
        with gzip.open(f"{root}/landing/inbound/{name}", "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    return root


def _loader(spark, root, db, with_missing_feed=False):
    _settings(spark, f"{root}/settings", with_missing_feed)
    args = argparse.Namespace(
        settings=f"{root}/settings", landing=f"file://{root}/landing", state=f"file://{root}/state",
        database=db, owner="ENROLL", jdbc_url=None, jdbc_driver=None, batch_size=1000, write_partitions=None,
    )
    return run.build_loader(spark, args)


def test_failure_before_any_file_is_recorded(spark):
    root = _area()
    loader = _loader(spark, root, "decide_nofile", with_missing_feed=True)
    outcome = {r.feed: r for r in loader.load_all()}
    assert outcome["member_address"].success == "N" and outcome["member_address"].file_name is None
    failed = loader.history().where(F.col("success") == "N").collect()
    assert len(failed) == 1 and failed[0]["file_name"] is None
