"""Command line for running tripflow jobs, for example with spark-submit:

    spark-submit --py-files tripflow.zip -m tripflow build-warehouse \\
        --source s3://lake/raw --target s3://lake/warehouse

Every command reads the raw tables from ``--source`` and writes under
``--target`` (a shared folder). The session comes from ``getOrCreate``, so the
cluster's own settings (shuffle partitions, ``spark.checkpoint.dir``) apply.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripflow", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str) -> argparse.ArgumentParser:
        c = sub.add_parser(name, help=help_text)
        c.add_argument("--source", required=True, help="folder of raw tables")
        c.add_argument("--target", required=True, help="shared folder to write under")
        return c

    command("build-warehouse", "full model build with data tests")
    command("check-suite", "run the data tests over an existing warehouse at --target")
    w = command("stage-window", "ingest, stage and report one run window")
    w.add_argument("--start", type=_day, required=True)
    w.add_argument("--end", type=_day, required=True)
    w.add_argument("--services", default="green,yellow")
    b = command("backfill", "run the window job once per month of a range")
    b.add_argument("--first", type=_month, required=True, help="YYYY-MM")
    b.add_argument("--last", type=_month, required=True, help="YYYY-MM")
    b.add_argument("--services", default="green,yellow")
    i = command("ingest", "land monthly raw files partitioned by year and month")
    i.add_argument("--first", type=_month, required=True)
    i.add_argument("--last", type=_month, required=True)
    i.add_argument("--services", default="green,yellow,fhv")
    s = command("stream-counts", "5-minute pickup counts from the topic's message files")
    s.add_argument("--topic", required=True, help="folder of message files")
    s.add_argument("--trigger", default="available",
                   help="'available' to drain and stop, or an interval such as '10 seconds'")
    s.add_argument("--run-seconds", type=float, default=None,
                   help="stop an interval-triggered stream after this many seconds")
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> dict:
    """Run one command and return a small summary."""
    from tripflow.session import prepare

    prepare(spark)
    if args.command == "build-warehouse":
        from tripflow.plans.build import build_trip_warehouse

        mart = build_trip_warehouse(spark, args.source, args.target)
        return {"mart_rows": mart.count()}
    if args.command == "check-suite":
        from tripflow.plans.build import check_suite
        from tripflow.quality.checks import enforce

        results = enforce(check_suite(spark, args.target))
        return {"tests": results.count(), "failed": 0}
    if args.command == "stage-window":
        from tripflow.plans.reports import stage_and_report_window

        out = stage_and_report_window(spark, args.source, args.target, args.start, args.end,
                                      tuple(args.services.split(",")))
        return {"report_rows": out.count()}
    if args.command == "backfill":
        from tripflow.plans.reports import backfill_trip_months

        out = backfill_trip_months(spark, args.source, args.target, args.first, args.last,
                                   tuple(args.services.split(",")))
        return {"report_rows": out.count()}
    if args.command == "ingest":
        from tripflow.sources.landing import ingest_raw_trip_files

        out = ingest_raw_trip_files(spark, args.source, args.target, args.services.split(","),
                                    args.first, args.last)
        return {"files_landed": out.count()}
    if args.command == "stream-counts":
        from tripflow.streaming.jobs import run_pickup_window_counts
        from tripflow.streaming.topic import read_message_files

        out = run_pickup_window_counts(spark, read_message_files(spark, args.topic), args.target,
                                       args.trigger, args.run_seconds)
        return {"windows": out.count()}
    raise ValueError(args.command)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripflow {args.command}").getOrCreate()
    print(json.dumps(run(args, spark)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
