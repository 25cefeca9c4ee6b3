"""Command line for the scheduled jobs: ``python -m verdant <job> [options]``.

Every job takes its paths and dates as options, so any scheduler can run it once a day (or
with a range of days for a backfill); the Spark settings come from ``spark-submit`` or the
cluster defaults, completed by :data:`verdant.session.DEFAULT_CONF`.
"""

from __future__ import annotations

import argparse

from verdant.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    p = argparse.ArgumentParser(prog="verdant")
    sub = p.add_subparsers(dest="job", required=True)

    db = sub.add_parser("db-daily", help="land one local day's changed rows of every operational table")
    db.add_argument("--tables", required=True, help="folder of operational Parquet tables")
    db.add_argument("--landing", required=True, help="landing root")
    db.add_argument("--day", required=True)
    db.add_argument("--bootstrap", action="store_true", help="first run: every row changed up to the end of the day")

    dbs = sub.add_parser("db-scheduled", help="the run of one day as a scheduler starts it: saved state decides between a first run and a daily one")
    dbs.add_argument("--tables", required=True)
    dbs.add_argument("--landing", required=True)
    dbs.add_argument("--day", required=True)
    dbs.add_argument("--force-first", action="store_true", help="repeat the first run")

    dbb = sub.add_parser("db-backfill", help="land a range of days, resuming after a stop")
    dbb.add_argument("--tables", required=True)
    dbb.add_argument("--landing", required=True)
    dbb.add_argument("--first", required=True)
    dbb.add_argument("--last", required=True)

    lg = sub.add_parser("log-backfill", help="land the three event files for a range of local days")
    lg.add_argument("--logs", required=True, help="folder or file of raw log entries")
    lg.add_argument("--format", default="parquet", choices=["parquet", "json"])
    lg.add_argument("--landing", required=True)
    lg.add_argument("--first", required=True)
    lg.add_argument("--last", required=True)

    fr = sub.add_parser("facts", help="rebuild both fact tables from the warehouse tables")
    fr.add_argument("--warehouse", required=True)
    fr.add_argument("--on-violation", default="raise", choices=["raise", "drop"])

    ing = sub.add_parser("ingest", help="load newly landed files named by notifications, then refresh the facts")
    ing.add_argument("--notifications", required=True, help="folder where notification files arrive")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--warehouse", required=True)
    ing.add_argument("--checkpoint", required=True)
    ing.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    ing.add_argument("--every", default="1 minute", help="trigger interval when continuous, e.g. '1 hour'")

    args = p.parse_args(argv)
    spark = build_session()
    if args.job == "db-daily":
        from verdant.plans import db_job

        run = db_job.db_bootstrap_run if args.bootstrap else db_job.db_daily_run
        run(spark, args.tables, args.landing, args.day).show(200, truncate=False)
    elif args.job == "db-scheduled":
        from verdant.plans import db_job

        db_job.db_scheduled_run(spark, args.tables, args.landing, args.day, args.force_first).show(200, truncate=False)
    elif args.job == "db-backfill":
        from verdant.plans import db_job

        db_job.db_backfill_days(spark, args.tables, args.landing, args.first, args.last).show(500, truncate=False)
    elif args.job == "log-backfill":
        from verdant.plans import log_job
        from verdant.sources.logs import read_log_entries

        entries = read_log_entries(spark, args.logs, args.format)
        log_job.log_backfill_days(spark, entries, args.landing, args.first, args.last).show(500, truncate=False)
    elif args.job == "facts":
        from verdant.streaming.file_arrival import refresh_facts_from_warehouse

        print(refresh_facts_from_warehouse(spark, args.warehouse, args.on_violation))
    elif args.job == "ingest":
        from verdant.streaming import file_arrival

        stream = file_arrival.read_notification_stream(spark, args.notifications)
        q = file_arrival.start_file_arrival_ingest(
            stream, args.landing, args.warehouse, args.checkpoint, available_now=not args.continuous,
            trigger_interval=args.every,
        )
        q.awaitTermination()


if __name__ == "__main__":
    main()
