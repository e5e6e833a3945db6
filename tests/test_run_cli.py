"""The command line over a small landing area written by the test."""

from __future__ import annotations

import gzip
import os
import subprocess
import sys
import tempfile

from snapload import run

# Made-up feed lines for the test: padding, quotes with an escaped quote and
# a comma, a blank line, a bad date, a missing given name and a short line.
MEMBER_LINES = [
    '000000001, G0001 ,Lee,Ann,0,,COMMERCIAL,19800101,,20200101,20210101',
    '000000002,G0001,"Lee","Bo",1,owing,COMMERCIAL,19821301,"said \\"hi\\", left",20200101,20210101',
    '   ',
    '000000003,G0002,Kim,,0,,MEDICARE,19500505,,20200101,20210101',
    '000000004,G0002,Park',
]
ALT_LINES = ['000000001,SUBSCRIBER,S1', '000000002, subscriber ,s1', '000000003,MBI,']


def _write_gz(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _settings(spark, folder: str, with_missing_feed: bool) -> None:
    specs = [
        ("member", r"member\.[0-9].*gz", "MEMBER", "MEMBER_A", "MEMBER_B", ["given_name"], "yyyyMMdd"),
        ("member_alt_id", r"member_alt_id\.[0-9].*gz", "MEMBERALTERNATE", "MEMBERALTERNATE_A",
         "MEMBERALTERNATE_B", [], "yyyyMMdd"),
    ]
    if with_missing_feed:
        specs.append(("member_address", r"member_address\.[0-9].*gz", "MEMBERADDRESS", "MEMBERADDRESS_A",
                      "MEMBERADDRESS_B", ["member_key"], None))
    spark.createDataFrame(
        specs, "feed string, file_pattern string, view_name string, table_a string, table_b string, "
               "required_columns array<string>, date_format string",
    ).write.mode("overwrite").parquet(f"{folder}/feed_specs.parquet")
    spark.createDataFrame(
        [("MEMBER", "ENROLL", "TABLE", "member_b")],
        "name string, owner string, referenced_type string, referenced_name string",
    ).write.mode("overwrite").parquet(f"{folder}/dependency_catalog.parquet")


def _area(spark, with_missing_feed: bool):
    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    _write_gz(f"{root}/landing/inbound/member.20260101.gz", MEMBER_LINES[:1])
    _write_gz(f"{root}/landing/inbound/member.20260102.gz", MEMBER_LINES)
    _write_gz(f"{root}/landing/inbound/member_alt_id.20260102.gz", ALT_LINES)
    _settings(spark, f"{root}/settings", with_missing_feed)
    return root


def _args(root: str, db: str, *extra: str) -> list[str]:
    return ["--settings", f"{root}/settings", "--landing", f"file://{root}/landing",
            "--state", f"file://{root}/state", "--database", db, *extra]


def test_all_feeds_load_and_publish(spark):
    root = _area(spark, with_missing_feed=False)
    assert run.main(_args(root, "cli_ok", "--publish")) == 0
    members = spark.table("cli_ok.MEMBER_A")
    assert sorted(r["member_key"] for r in members.collect()) == ["000000001", "000000002"]  # 3 and 4 lack a given name
    bo = members.where("member_key = '000000002'").first()
    assert bo["group_code"] == "G0001" and bo["birth_date"] is None
    assert bo["note"] == 'said "hi", left'
    assert spark.table("cli_ok.MEMBERALTERNATE_A").count() == 3
    assert spark.table("cli_ok.MEMBER").count() == 2  # the view now reads MEMBER_A


def test_exit_status_reports_a_failed_feed(spark):
    root = _area(spark, with_missing_feed=True)
    assert run.main(_args(root, "cli_fail")) == 1
    assert spark.table("cli_fail.MEMBER_A").count() == 2


def test_resume_skips_loaded_feeds(spark):
    root = _area(spark, with_missing_feed=False)
    assert run.main(_args(root, "cli_resume")) == 0
    assert run.main(_args(root, "cli_resume", "--resume")) == 0
    assert spark.table("cli_resume.MEMBER_A").count() == 2


def test_resume_publishes_what_an_earlier_run_loaded(spark):
    root = _area(spark, with_missing_feed=False)
    assert run.main(_args(root, "cli_late")) == 0  # loaded, never published
    assert run.main(_args(root, "cli_late", "--resume", "--publish")) == 0
    assert spark.table("cli_late.MEMBER").count() == 2


PROCESS = """
import sys
from pyspark.sql import SparkSession
from snapload import run
status = run.main(sys.argv[1:])
spark = SparkSession.getActiveSession()
live = spark.sql("SHOW TBLPROPERTIES cli_apart.MEMBER ('live_table')").first()["value"]
print("result", status, live, spark.table("cli_apart.MEMBER").count(), spark.table("cli_apart.MEMBERALTERNATE").count())
"""


def test_separate_processes_alternate_the_tables(spark):
    root = _area(spark, with_missing_feed=False)
    options = ("--master local[2] --driver-memory 1g --conf spark.ui.enabled=false "
               f"--conf spark.sql.shuffle.partitions=2 --conf spark.sql.warehouse.dir={root}/warehouse pyspark-shell")
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path), "PYSPARK_SUBMIT_ARGS": options}

    def load(*extra: str) -> list[str]:
        done = subprocess.run([sys.executable, "-c", PROCESS, *_args(root, "cli_apart", *extra)],
                              env=env, cwd=root, capture_output=True, text=True, timeout=300)
        found = [line for line in done.stdout.splitlines() if line.startswith("result")]
        assert found, done.stderr[-2000:]
        return found[0].split()[1:]

    assert load("--publish") == ["0", "MEMBER_A", "2", "3"]
    _write_gz(f"{root}/landing/inbound/member.20260103.gz", MEMBER_LINES[:1])
    assert load() == ["0", "MEMBER_A", "2", "3"]  # readers keep the old snapshot until it is published
    assert load("--resume", "--publish") == ["0", "MEMBER_B", "1", "3"]
    assert load("--publish") == ["0", "MEMBER_A", "1", "3"]


def test_an_invalid_pattern_fails_its_feed_only(spark):
    root = _area(spark, with_missing_feed=False)
    specs = spark.read.parquet(f"{root}/settings/feed_specs.parquet").collect()
    broken = [{**r.asDict(), "file_pattern": "member_alt_id.(" if r["feed"] == "member_alt_id" else r["file_pattern"]}
              for r in specs]
    spark.createDataFrame(broken, "feed string, file_pattern string, view_name string, table_a string, table_b string, "
                          "required_columns array<string>, date_format string",
                          ).write.mode("overwrite").parquet(f"{root}/settings/feed_specs.parquet")
    assert run.main(_args(root, "cli_pattern")) == 1
    assert spark.table("cli_pattern.MEMBER_A").count() == 2
    events = spark.read.parquet(f"file://{root}/state/events/*")
    assert events.where("success = 'N'").count() == 1


def _change_specs(spark, root: str, change) -> None:
    specs = [r.asDict() for r in spark.read.parquet(f"{root}/settings/feed_specs.parquet").collect()]
    spark.createDataFrame([change(s) for s in specs], "feed string, file_pattern string, view_name string, table_a string, "
                          "table_b string, required_columns array<string>, date_format string",
                          ).write.mode("overwrite").parquet(f"{root}/settings/feed_specs.parquet")


def test_a_bad_table_name_fails_its_feed_only(spark):
    root = _area(spark, with_missing_feed=False)
    _change_specs(spark, root, lambda s: s | ({"table_a": "BAD-NAME"} if s["feed"] == "member_alt_id" else {}))
    assert run.main(_args(root, "cli_name", "--publish")) == 1
    assert spark.table("cli_name.MEMBER").count() == 2
    assert spark.read.parquet(f"file://{root}/state/events/*").where("success = 'N'").count() == 1


def test_a_view_that_fails_leaves_the_others_to_be_published(spark):
    root = _area(spark, with_missing_feed=False)
    _change_specs(spark, root, lambda s: s | ({"view_name": "NO-VIEW"} if s["feed"] == "member" else {}))
    assert run.main(_args(root, "cli_view", "--publish")) == 1
    assert spark.table("cli_view.MEMBERALTERNATE").count() == 3


def test_rejects_are_written_beside_the_same_load(spark):
    root = _area(spark, with_missing_feed=False)
    assert run.main(_args(root, "cli_plain")) == 0
    plain = spark.table("cli_plain.MEMBER_A").drop("ID").collect()
    args = run.parse_args([*_args(root, "cli_rejects"), "--rejects"])
    args.state += "-rejects"
    loader = run.build_loader(spark, args)
    assert [r.success for r in loader.load_all()] == ["Y", "Y"]
    assert sorted(map(repr, spark.table("cli_rejects.MEMBER_A").drop("ID").collect())) == sorted(map(repr, plain))
    got = loader.rejects().where("feed = 'member'").groupBy("line").agg({"reason": "count"}).collect()
    # The short line has too few fields and lacks five required ones.
    assert {r[0]: r[1] for r in got} == {MEMBER_LINES[1]: 1, MEMBER_LINES[3]: 1, MEMBER_LINES[4]: 6}
    counts = {r["feed"]: (r["file_name"], r["rows_read"], r["rows_kept"]) for r in loader.row_counts().collect()}
    assert counts == {"member": ("member.20260102.gz", 4, 2), "member_alt_id": ("member_alt_id.20260102.gz", 3, 3)}
