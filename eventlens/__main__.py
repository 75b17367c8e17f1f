"""Command line: run one job, refresh the dashboard, or ingest CSV drops.

    python -m eventlens job best_days DATA_DIR OUT_DIR
    python -m eventlens page host_analysis DATA_DIR OUT_DIR --category Business --hosts-by-events 20
    python -m eventlens refresh DATA_DIR OUT_DIR
    python -m eventlens ingest DROP_DIR TABLE_DIR QUARANTINE_DIR
    python -m eventlens list

DATA_DIR holds listings.parquet, geocodes.parquet and stopwords.parquet.
The session comes from the environment (spark-submit settings); intermediate
tables go under its spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def _jobs():
    from eventlens.plans import jobs
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run one job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("out_dir")
    page = sub.add_parser("page", help="write one dashboard view for a category and host list sizes")
    page.add_argument("view")
    page.add_argument("data_dir")
    page.add_argument("out_dir")
    page.add_argument("--category", default="All")
    page.add_argument("--hosts-by-events", type=int, default=10, metavar="N", help="5 to 20")
    page.add_argument("--hosts-by-attendance", type=int, default=10, metavar="N", help="5 to 20")
    refresh = sub.add_parser("refresh", help="write every report of every view for each category choice")
    refresh.add_argument("data_dir")
    refresh.add_argument("out_dir")
    ingest = sub.add_parser("ingest", help="ingest CSV drops not yet written")
    ingest.add_argument("drop_dir")
    ingest.add_argument("table_dir")
    ingest.add_argument("quarantine_dir")
    sub.add_parser("list", help="list the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0
    spark = SparkSession.builder.appName(f"eventlens-{args.command}").getOrCreate()
    if args.command == "job":
        found = _jobs().get(args.name)
        if found is None or args.name == "dashboard_refresh":
            parser.error(f"unknown job {args.name!r}; see 'list'")
        found(spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    elif args.command == "page":
        from eventlens.plans import views
        try:
            rows = views.page(spark, args.data_dir, args.view, args.category, args.hosts_by_events, args.hosts_by_attendance)
        except ValueError as wrong:
            parser.error(str(wrong))
        rows.write.mode("overwrite").parquet(args.out_dir)
    elif args.command == "refresh":
        from eventlens.plans import jobs
        jobs.dashboard_refresh(spark, args.data_dir, args.out_dir).show(200, truncate=False)
    else:
        from eventlens.sources.csv_drops import ingest_listings
        done = ingest_listings(spark, args.drop_dir, args.table_dir, args.quarantine_dir)
        print(f"ingested {len(done)} drop(s)")
    return 0


if __name__ == "__main__":
    sys.exit(main())
