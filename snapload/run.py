"""Command line: load every feed, optionally publish, exit non-zero on any failure.

    spark-submit snapload/run.py --settings /data/enroll_settings \\
        --landing hdfs:///landing/enroll --state hdfs:///jobs/enroll \\
        --database enroll [--publish]

``--settings`` holds ``feed_specs.parquet`` and ``dependency_catalog.parquet``.
The landing area is listed with Spark (metadata only).  Load history events
and published view dependencies are kept under ``--state``; tables go to
the catalog database ``--database`` (Parquet, located under ``--state``), or,
with ``--jdbc-url``, to a relational database.  One outcome row per feed is
printed; the exit status is 1 when any feed failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from snapload.feeds import read_specs
from snapload.operators.history import EventStore
from snapload.operators.targets import CatalogTarget, DependencyCatalog, JdbcTarget
from snapload.plans.load import FeedLoader
from snapload.sources.landing import list_directory
from snapload.sources.tables import read_table


def build_loader(spark: SparkSession, args: argparse.Namespace) -> FeedLoader:
    state = args.state.rstrip("/")
    specs = read_specs(read_table(spark, args.settings, "feed_specs"))
    deps = DependencyCatalog(spark, read_table(spark, args.settings, "dependency_catalog"),
                             f"{state}/dependencies", owner=args.owner)
    if args.jdbc_url:
        props = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
        target = JdbcTarget(spark, args.jdbc_url, props, batchsize=args.batch_size,
                            num_partitions=args.write_partitions,
                            replace_view=not getattr(args, "drop_create_views", False))
    else:
        target = CatalogTarget(spark, args.database, f"{state}/tables")
    return FeedLoader(
        spark=spark,
        specs=specs,
        listing=list_directory(spark, args.landing),
        landing_root=args.landing,
        target=target,
        dependencies=deps,
        events=EventStore(spark, f"{state}/events"),
        rejects_root=f"{state}/rejects" if getattr(args, "rejects", False) else None,
    )


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("--settings", required=True, help="folder with feed_specs and dependency_catalog tables")
    p.add_argument("--landing", required=True, help="landing root (its inbound folder is searched)")
    p.add_argument("--state", required=True, help="shared folder for history events, dependencies and tables")
    p.add_argument("--database", default="enroll", help="catalog database of the A/B tables")
    p.add_argument("--owner", default="ENROLL", help="schema owner of the serving views")
    p.add_argument("--jdbc-url", default=None, help="write to this database instead of the catalog")
    p.add_argument("--jdbc-driver", default=None)
    p.add_argument("--batch-size", type=int, default=10000, help="rows per JDBC insert batch")
    p.add_argument("--write-partitions", type=int, default=None, help="most concurrent JDBC connections")
    p.add_argument("--drop-create-views", action="store_true",
                   help="for databases without CREATE OR REPLACE VIEW")
    p.add_argument("--publish", action="store_true", help="repoint views after successful loads")
    p.add_argument("--rejects", action="store_true", help="also write malformed lines, with reasons, under --state")
    p.add_argument("--resume", action="store_true", help="skip feeds whose latest file already loaded")
    return p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("snapload").getOrCreate()
    loader = build_loader(spark, args)
    if not args.jdbc_url:
        loader.restore_tables()
    if args.resume:
        outcome = loader.resume()
        failed = outcome.where("action = 'fail' OR (action = 'load' AND rows_loaded IS NULL)").count() > 0
        outcome.show(truncate=False)
        if args.publish:
            late = loader.unpublished()
            loader.publish(late).show(truncate=False)
            failed = failed or any(r.success != "Y" for r in late)
        return 1 if failed else 0
    results = loader.load_all()
    loader.outcomes(results).show(truncate=False)
    if args.publish:
        loader.publish(results).show(truncate=False)
    return 1 if any(r.success != "Y" for r in results) else 0


if __name__ == "__main__":
    sys.exit(main())
