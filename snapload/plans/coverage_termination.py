"""How likely is an active coverage to be terminated by the next snapshot?

A case is a coverage that is active in one snapshot and present in the next.  It
is described by what its own snapshot and earlier ones show, never later ones.
The model learns from all cases but those of the last two snapshots: the cases of
the last but one are held out as a test, as a forecast would meet them, and the
active coverages of the newest snapshot are forecast.  Cases aren't weighted, so
scores are shares that can be added up to expected terminations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.plans.snapshot_jobs import keyed_snapshots, snapshot_files

FEATURES = ["tenure", "has_end", "until_end", "is_new", "was_terminated", "is_primary", "member_coverages",
            "channel_rate", "plan_rate"]
#: Cases that a channel's or plan's own share of terminations is mixed with.
PRIOR_CASES = 200


def coverage_cases(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Active coverages of every snapshot with their features; terminated is null if the next one lacks them.

    ``rows`` has one row per file_name and coverage_key, ``files`` numbers the files.
    """
    rows = rows.join(F.broadcast(files), "file_name").withColumn("status", F.upper("status"))
    over_time = Window.partitionBy("coverage_key").orderBy("idx")
    earlier = over_time.rowsBetween(Window.unboundedPreceding, -1)
    follows = F.lead("idx").over(over_time) == F.col("idx") + 1
    day, end = F.col("snapshot_date"), F.when(F.year("end_date") < 9999, F.col("end_date"))
    active = rows.select(
        "idx", "file_name", "coverage_key", "member_key", "status", F.upper("channel").alias("channel"), "plan_code",
        F.when(follows, F.coalesce(F.lead("status").over(over_time) == "TERMED", F.lit(False))).alias("terminated"),
        F.log1p(F.greatest(F.coalesce(F.datediff(day, "start_date"), F.lit(0)), F.lit(0))).alias("tenure"),
        end.isNotNull().cast("double").alias("has_end"),
        (F.greatest(F.least(F.coalesce(F.datediff(end, day), F.lit(0)), F.lit(365)), F.lit(-365)) / 365).alias("until_end"),
        ((F.col("idx") > 0) & F.lag("idx").over(over_time).isNull()).cast("double").alias("is_new"),
        F.coalesce(F.max((F.col("status") == "TERMED").cast("double")).over(earlier), F.lit(0.0)).alias("was_terminated"),
        F.coalesce((F.upper("primary_flag") == "Y").cast("double"), F.lit(0.0)).alias("is_primary"),
    ).where("status = 'ACTIVE'")
    held = active.groupBy("idx", "member_key").agg(F.log1p(F.count(F.lit(1))).alias("member_coverages"))
    out = active.join(held, ["idx", "member_key"], "left").fillna({"member_coverages": 0.0})
    for group, name in (("channel", "channel_rate"), ("plan_code", "plan_rate")):
        out = out.join(_known_rates(active, group, name), ["idx", group], "left").fillna({name: 0.0})
    return out


def _known_rates(active: DataFrame, group: str, name: str) -> DataFrame:
    """Per snapshot, how a group's latest known share of terminations differs from that of all cases.

    What ended between the snapshot before and this one is known by now.
    """
    ended = (active.where("terminated IS NOT NULL").groupBy("idx", group)
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("terminated").alias("t")))
    whole = Window.partitionBy("idx")
    share = F.sum("t").over(whole) / F.sum("n").over(whole)
    rate = (F.col("t") + PRIOR_CASES * share) / (F.col("n") + PRIOR_CASES) - share
    return ended.select((F.col("idx") + 1).alias("idx"), group, rate.alias(name))


def termination_score(cases: DataFrame) -> Column:
    """The probability learned from ``cases``, as an expression of their features."""
    known = cases.agg(F.count(F.lit(1)).alias("n"), F.count_if("terminated").alias("t")).first()
    if known["t"] in (0, known["n"]):  # nothing to tell apart
        return F.lit((known["t"] + 1) / (known["n"] + 2))
    seen = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(cases.withColumn("label", F.col("terminated").cast("double")))
    model = LogisticRegression(maxIter=50, regParam=1e-3).fit(seen.select("features", "label"))
    z = F.lit(float(model.intercept))
    for weight, name in zip(model.coefficients.toArray(), FEATURES):
        z = z + float(weight) * F.col(name)
    return 1 / (1 + F.exp(-z))


def coverage_termination_model(spark: SparkSession, tables: str) -> DataFrame:
    """(scored_file, coverage_key, terminated, score) of the test cases and of the forecast."""
    files = snapshot_files(spark, tables, "member_coverage")
    newest = (files.agg(F.max("idx")).first()[0] or 0)
    path = f"{run_folder(spark, 'termination')}/cases"
    coverage_cases(keyed_snapshots(spark, tables, "member_coverage", "coverage_key"), files).write.parquet(path)
    cases = spark.read.parquet(path)
    score = termination_score(cases.where((F.col("idx") < newest - 1) & F.col("terminated").isNotNull()))
    scored = (F.col("idx") == newest) | ((F.col("idx") == newest - 1) & F.col("terminated").isNotNull())
    return cases.where(scored).select(F.col("file_name").alias("scored_file"), "coverage_key", "terminated", score.alias("score"))
