"""Command line for the scheduled jobs.

    python -m postpulse land --source DIR --topics ROOT [--prefix P] [--partitions N]
    python -m postpulse daily --topics ROOT --output DIR --run-date YYYY-MM-DD [--prefix P]
    python -m postpulse incremental --topics ROOT --output DIR --state DIR [--prefix P]
    python -m postpulse ingest --source DIR --root DIR [--continuous] [--table-format F]
    python -m postpulse ingest --format F [--option KEY=VALUE ...] [--source PATH] --root DIR

Spark settings come from ``spark-submit`` or the environment; the session
must name ``spark.checkpoint.dir`` on shared storage for the stream jobs.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame

from postpulse.plans.batch import daily_batch_reports
from postpulse.session import build_session
from postpulse.sources.tables import read_raw
from postpulse.sources.topics import land_topic_folders
from postpulse.streaming.incremental import incremental_topic_load
from postpulse.streaming.ingest import await_all, ingest_all, open_capture, open_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postpulse")
    jobs = parser.add_subparsers(dest="job", required=True)
    land = jobs.add_parser("land", help="land raw tables as JSON-lines topic folders")
    land.add_argument("--source", required=True)
    land.add_argument("--topics", required=True)
    land.add_argument("--prefix", default="posts")
    land.add_argument("--partitions", type=int, default=1)
    daily = jobs.add_parser("daily", help="clean the landed topics and store the nine reports")
    daily.add_argument("--topics", required=True)
    daily.add_argument("--output", required=True)
    daily.add_argument("--run-date", required=True)
    daily.add_argument("--prefix", default="posts")
    inc = jobs.add_parser("incremental", help="clean and append topic files not loaded yet")
    inc.add_argument("--topics", required=True)
    inc.add_argument("--output", required=True)
    inc.add_argument("--state", required=True)
    inc.add_argument("--prefix", default="posts")
    ingest = jobs.add_parser("ingest", help="ingest the three message streams")
    ingest.add_argument("--source", help="folder with captured messages, or the stream's path")
    ingest.add_argument("--format", help="stream source to read instead of captured messages")
    ingest.add_argument("--option", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the stream source, such as the stream's name")
    ingest.add_argument("--table-format", default="parquet")
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--continuous", action="store_true",
                        help="keep running on a one-minute trigger instead of draining once")
    args = parser.parse_args(argv)
    if args.job == "ingest" and not (args.source or args.format):
        parser.error("ingest needs --source or --format")

    spark = build_session(f"postpulse-{args.job}")
    if args.job == "land":
        tables = {e: read_raw(spark, args.source, e) for e in ("pin", "geo", "user")}
        land_topic_folders(spark, tables, args.topics, args.prefix, args.partitions).show()
    elif args.job == "daily":
        daily_batch_reports(spark, args.topics, args.prefix, args.output, args.run_date) \
            .show(truncate=False)
    elif args.job == "incremental":
        incremental_topic_load(spark, args.topics, args.prefix, args.output, args.state).show()
    else:
        def stream() -> DataFrame:
            if args.format:
                options = dict(option.split("=", 1) for option in args.option)
                return open_stream(spark, args.source, args.format, options)
            return open_capture(spark, args.source)

        started = ingest_all(stream, args.root, available_now=not args.continuous,
                             fmt=args.table_format)
        await_all(started)


if __name__ == "__main__":
    main()
