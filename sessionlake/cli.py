"""Command line for the daily batch, for spark-submit or any scheduler.

    spark-submit sessionlake/cli.py ingest    --csv BULK.csv --lake LAKE
    spark-submit sessionlake/cli.py slice     --lake LAKE --day 2025-03-19 --out RAW_DIR
    spark-submit sessionlake/cli.py transform --raw RAW_DIR --out OUT [--day 2025-03-19]
    spark-submit sessionlake/cli.py daily-run --lake LAKE --warehouse WH --work WORK --day 2025-03-19
    spark-submit sessionlake/cli.py load      --out OUT --warehouse WH --day 2025-03-19
    spark-submit sessionlake/cli.py reconcile --warehouse WH --day 2025-03-19 --rows-sent 2500
    spark-submit sessionlake/cli.py summary   --warehouse WH
    spark-submit sessionlake/cli.py sql       --warehouse WH "SELECT * FROM daily_summary"
    spark-submit sessionlake/cli.py stream    --input RAW_DIR --out OUT --checkpoint CK [--once]

``--as-of`` fixes the run's current time (default: the start of the run).
Each command prints a short JSON report on standard output.
"""

from __future__ import annotations

import argparse
import json
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sessionlake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="bulk CSV export -> day-partitioned lake")
    ingest.add_argument("--csv", required=True)
    ingest.add_argument("--lake", required=True)

    cut = sub.add_parser("slice", help="one day from the lake (nearest-day fallback) -> events_<day>.csv")
    cut.add_argument("--lake", required=True)
    cut.add_argument("--day", required=True)
    cut.add_argument("--out", required=True)
    cut.add_argument("--no-fallback", action="store_true")

    transform = sub.add_parser("transform", help="raw day files -> clean events, quarantine, sessions")
    transform.add_argument("--raw", required=True, help="folder of events_<day>.csv files")
    transform.add_argument("--out", required=True)
    transform.add_argument("--day", help="only this file day (default: every day in --raw)")
    transform.add_argument("--as-of")
    transform.add_argument("--threshold", type=float, default=0.05, help="drop rate above which a day is warned of")

    load = sub.add_parser("load", help="append a day's transformed sessions to the warehouse, after checks")
    load.add_argument("--out", required=True, help="where transform wrote")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--day", required=True)
    load.add_argument("--as-of")

    reconcile = sub.add_parser("reconcile", help="fail if the day's stored rows differ from those sent")
    reconcile.add_argument("--warehouse", required=True)
    reconcile.add_argument("--day", required=True)
    reconcile.add_argument("--rows-sent", type=int, required=True)

    daily = sub.add_parser("daily-run", help="slice, clean, roll up, check and load one day")
    daily.add_argument("--lake", required=True)
    daily.add_argument("--warehouse", required=True)
    daily.add_argument("--work", help="folder that also gets the day's events as a CSV file")
    daily.add_argument("--day", required=True)
    daily.add_argument("--as-of")
    daily.add_argument("--threshold", type=float, default=0.05, help="drop rate above which the day is warned of")

    stream = sub.add_parser("stream", help="keep per-day session rows current as day files arrive")
    stream.add_argument("--input", required=True, help="folder receiving events_<day>.csv files")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True, help="shared folder for the stream's progress")
    stream.add_argument("--once", action="store_true", help="process the files present now, then stop")
    stream.add_argument("--as-of")

    summary = sub.add_parser("summary", help="daily KPIs of the warehouse, newest first")
    summary.add_argument("--warehouse", required=True)
    summary.add_argument("--days", type=int, default=10)

    sql = sub.add_parser("sql", help="query the views session_stats and daily_summary")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("query")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Parse ``argv``, run one command and print its JSON report."""
    args = _parser().parse_args(argv)

    from pyspark.sql import SparkSession

    from sessionlake.functions.dates import parse_day
    from sessionlake.functions.times import as_instant

    if getattr(args, "day", None):
        parse_day(args.day)
    spark = SparkSession.builder.appName(f"sessionlake-{args.command}").getOrCreate()
    as_of = as_instant(getattr(args, "as_of", None))

    if args.command == "ingest":
        from sessionlake.operators.lake import lake_profile, with_event_date
        from sessionlake.schemas import EVENT_COLUMNS
        from sessionlake.sources.csv_files import read_typed_csv
        from sessionlake.sources.lake import write_event_lake

        typed = with_event_date(read_typed_csv(spark, args.csv))
        written = write_event_lake(typed.select(*EVENT_COLUMNS, "date"), args.lake)
        profile = lake_profile(written.select("date")).collect()
        report = {"rows": sum(r["rows"] for r in profile), "days": sum(1 for r in profile if r["date"])}
    elif args.command == "slice":
        from sessionlake.plans.slicing import slice_day
        from sessionlake.sources.lake import partition_days, read_lake

        sliced = slice_day(read_lake(spark, args.lake), args.day, export_dir=args.out,
                           allow_fallback=not args.no_fallback, days=partition_days(spark, args.lake))
        report = {"day": args.day, "source_day": sliced.source.isoformat(), "fallback": sliced.fallback,
                  "path": sliced.csv_path}
    elif args.command == "transform":
        from sessionlake.plans.transform import run_transform
        from sessionlake.sources.csv_files import read_raw_csv

        run = run_transform(read_raw_csv(spark, f"{args.raw.rstrip('/')}/events_*.csv"), args.out, as_of,
                            day=args.day, threshold=args.threshold)
        report = {"days": run.days, "high_drop_rate_days": run.flagged_days,
                  "counts": [r.asDict() for r in run.report.orderBy("file_date").collect()]}
    elif args.command == "daily-run":
        from sessionlake.plans.daily import daily_run
        from sessionlake.sources.lake import partition_days, read_lake

        run = daily_run(read_lake(spark, args.lake), args.warehouse, args.work, args.day, as_of, args.threshold,
                        lake_days=partition_days(spark, args.lake))
        report = {"day": run.day, "source_day": run.slice.source.isoformat(), "fallback": run.slice.fallback,
                  "rows_sent": run.rows_sent, "rows_stored": run.rows_stored}
    elif args.command == "load":
        from sessionlake.plans.loads import load_day
        from sessionlake.sources.outputs import read_sessions

        sessions = read_sessions(spark, args.out.rstrip("/"), [args.day])
        report = {"day": args.day, "rows_sent": load_day(sessions, args.warehouse, args.day, as_of).rows_sent}
    elif args.command == "reconcile":
        from pyspark.sql import functions as F

        from sessionlake.operators.quality import assert_reconciled, load_reconciliation
        from sessionlake.sources.warehouse import read_warehouse

        sent = spark.createDataFrame([(args.day, args.rows_sent)], "etl_date string, rows_sent bigint")
        sent = sent.withColumn("etl_date", F.col("etl_date").cast("date"))
        assert_reconciled(load_reconciliation(sent, read_warehouse(spark, args.warehouse, [args.day])))
        report = {"day": args.day, "rows_stored": args.rows_sent}
    elif args.command == "sql":
        from sessionlake.sources.warehouse import create_views

        create_views(spark, args.warehouse)
        report = {"rows": [r.asDict() for r in spark.sql(args.query).collect()]}
    elif args.command == "stream":
        from sessionlake.streaming.file_sessions import start_session_stream

        query = start_session_stream(spark, args.input, args.out, args.checkpoint, as_of, available_now=args.once)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        report = {"batches": query.lastProgress["batchId"] + 1 if query.lastProgress else 0}
    else:
        from sessionlake.operators.reports import summary_preview
        from sessionlake.sources.warehouse import read_warehouse

        rows = summary_preview(read_warehouse(spark, args.warehouse), args.days).collect()
        report = {"days": [{k: str(v) for k, v in r.asDict().items()} for r in rows]}
    print(json.dumps(report, default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
