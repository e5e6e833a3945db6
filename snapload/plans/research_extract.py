"""An enrollment extract for research: no names, keys, exact dates or free text.

Member keys become keyed pseudonyms (HMAC-SHA256), so one person's rows can be
linked, but only who holds the secret can tell which member they belong to.  The
secret never becomes part of a query plan, where explain() or an event log would
show it: its two derived blocks are rows of a tiny table, read by subqueries.
"""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapload.fs import run_folder
from snapload.plans import common as C
from snapload.plans.coverage_jobs import coverage_rows
from snapload.sources import lines as L

#: Environment variable that holds the secret where none is passed.
SECRET_SETTING = "SNAPLOAD_PSEUDONYM_SECRET"
#: Members older than this share one birth year.
OLDEST_AGE = 89


def pseudonym(spark: SparkSession, value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text under ``secret``, in hex; null stays null."""
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    pads = [bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C)]
    keys = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")
    inner, outer = (keys.select(c).scalar() for c in keys.columns)
    once = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, once), 256)


def research_rows(spark: SparkSession, coverage: DataFrame, members: DataFrame, secret: bytes) -> DataFrame:
    """One row per coverage row; ``members`` has one row per member_key, and both have file_name."""
    oldest = F.year(L.snapshot_date("file_name")) - OLDEST_AGE
    born = F.year("birth_date")
    known = members.select("member_key", "segment", F.when(born < oldest, oldest - 1).otherwise(born).alias("birth_year"))
    return coverage.join(known, "member_key", "left").select(
        pseudonym(spark, F.col("member_key"), secret).alias("person_ref"), "segment", "birth_year",
        F.year("start_date").alias("start_year"), F.year("end_date").alias("end_year"),
        F.upper("status").alias("status"), F.upper("tier").alias("tier"), "plan_code")


def deidentified_enrollment_extract(spark: SparkSession, tables: str, secret: str | None = None,
                                    out: str | None = None) -> DataFrame:
    """Write the extract of the latest snapshots to a new table ``out`` and return it as read back.

    The secret comes from the argument or from SNAPLOAD_PSEUDONYM_SECRET; the
    same secret gives the same pseudonyms in every extract.  Without one, a
    random secret is used once and forgotten, so that extracts can't be linked.
    """
    key = secret or os.environ.get(SECRET_SETTING) or secrets.token_hex(32)
    members = L.parse_typed(C.latest_lines(spark, tables, "member"), "member")
    rows = research_rows(spark, coverage_rows(spark, tables), C.last_row_per_key(members, "member_key"), key.encode())
    out = out or f"{run_folder(spark, 'research')}/enrollment"
    rows.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
