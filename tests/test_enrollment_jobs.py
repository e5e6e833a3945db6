"""Enrollment questions by their laws, on small rows made up for the tests and on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import hmac
import os
import random

import pytest
from pyspark.sql import functions as F
from snapload.plans import coverage_termination, research_extract
from snapload.plans.snapshot_jobs import keyed_snapshots, snapshot_files

COVERAGE = ("member_key string, start_date date, end_date date, coverage_key string, primary_flag string, "
            "plan_code string, line_no long")
EPOCH = dt.date(1970, 1, 1)


def made_coverage(n: int, seed: int = 5) -> list[tuple]:
    """Rows of a few members, half of them of one placeholder; some reversed, open-ended or without a start."""
    rnd, rows = random.Random(seed), []
    for i in range(n):
        start = EPOCH + dt.timedelta(rnd.randint(-400, 20_000)) if rnd.random() < 0.95 else None
        end = None if rnd.random() < 0.2 else (start or EPOCH) + dt.timedelta(rnd.choice([-5, 0, 1, 30, 700, 5000]))
        end = dt.date(9999, 12, 31) if rnd.random() < 0.05 else end
        rows.append((rnd.choice(["hot", "hot", "hot", "a", "b", "c"]), start, end, rnd.choice([None, "k1", "k2", "k3"]),
                     rnd.choice(["Y", "y", "N", None]), f"p{i}", i))
    return rows


def rank(row: tuple) -> tuple:
    _, start, _, key, flag, _, line = row
    return (flag or "").upper() != "Y", -start.toordinal(), key is None, key or "", line


def holds(row: tuple, day: dt.date) -> bool:
    return row[1] is not None and row[1] <= day and (row[2] is None or day <= row[2])


def test_pseudonyms_are_hmacs_that_plans_do_not_show(spark, sf001, tmp_path, capsys):
    secret = "made up for this test"
    keys = spark.createDataFrame([("000123",), ("é",), (None,)], "k string")
    for key in (secret.encode(), b"x" * 100):
        hidden = keys.select("k", research_extract.pseudonym(spark, F.col("k"), key).alias("p"))
        assert {r["k"]: r["p"] for r in hidden.collect()} == {
            k: k and hmac.new(key, k.encode(), "sha256").hexdigest() for k in ("000123", "é", None)}
        hidden.explain("extended")
        plan = capsys.readouterr().out.lower()
        assert "sha2" in plan
        for pad in (0, 0x36, 0x5C):
            start = bytes(b ^ pad for b in key[:12])
            assert start.hex() not in plan and start.decode("latin-1") not in plan
    out = str(tmp_path / "extract")
    rows = research_extract.deidentified_enrollment_extract(spark, sf001, secret, out)
    again = research_extract.deidentified_enrollment_extract(spark, sf001, secret)
    assert sorted(map(repr, rows.collect())) == sorted(map(repr, again.collect()))
    assert rows.agg(F.min("birth_year")).first()[0] == 1936
    for name in os.listdir(out):
        with open(os.path.join(out, name), "rb") as f:
            assert secret.encode() not in f.read()


def test_termination_cases_know_nothing_of_later_snapshots(spark, sf001):
    rows, files = keyed_snapshots(spark, sf001, "member_coverage", "coverage_key"), snapshot_files(spark, sf001, "member_coverage")
    seen = ["idx", "coverage_key", *coverage_termination.FEATURES]
    whole = coverage_termination.coverage_cases(rows, files).where("idx < 3").select(seen)
    before = coverage_termination.coverage_cases(rows, files.where("idx < 3")).select(seen)
    assert whole.count() > 1000 and whole.exceptAll(before).count() == before.exceptAll(whole).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_termination_scores_add_up_to_terminations(spark, sf001, folder):
    got = coverage_termination.coverage_termination_model(spark, os.path.join(os.path.dirname(sf001), folder))
    test, forecast = got.groupBy("scored_file").agg(
        F.count_if("terminated").alias("ended"), F.sum("score").alias("expected"), F.count("terminated").alias("known"),
        F.min("score").alias("low"), F.max("score").alias("high")).orderBy("scored_file").collect()
    assert 0.5 <= test["expected"] / test["ended"] <= 2 and forecast["known"] == 0
    assert 0 < min(test["low"], forecast["low"]) and max(test["high"], forecast["high"]) < 1
