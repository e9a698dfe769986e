"""Command line for the pipeline's jobs.

    python -m jobpulse report <job> <tables_dir> <output_path> [--format parquet]
    python -m jobpulse report --list
    python -m jobpulse collect --pages PAGES.parquet --out LANDING [--now ISO]
    python -m jobpulse publish --landing LANDING --raw TOPIC [--now ISO]
    python -m jobpulse stream --raw TOPIC --cleansed TOPIC --checkpoint DIR [--counters DIR]
    python -m jobpulse load --cleansed TOPIC --table DB.TABLE --checkpoints DIR [--database-location DIR]
    python -m jobpulse rebuild --cleansed TOPIC --table DB.TABLE --checkpoints DIR [--database-location DIR]
    python -m jobpulse purge --table DB.TABLE [--as-of ISO] [--days 7]
    python -m jobpulse merge --table DB.TABLE [--open-from DATE]

A TOPIC is a Parquet folder path, or ``kafka://host:port[,host:port]/topic``.
``stream`` and ``load`` run until stopped; add ``--once`` to process what is
there and stop.  Times default to the current time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from jobpulse.plans import collect, listing_jobs, publish, serving_reports, topic_jobs
from jobpulse.settings import RETENTION_DAYS, iso_utc_to_ms
from jobpulse.sources.topics import Topic
from jobpulse.streaming import posting_stream, serving_load


def report_jobs() -> dict:
    """Every ``(spark, tables_dir)`` job by name."""
    jobs = {}
    for module in (serving_reports, topic_jobs, listing_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def parse_topic(text: str) -> Topic:
    """A Parquet folder path, or ``kafka://servers/topic``."""
    if text.startswith("kafka://"):
        servers, name = text[len("kafka://"):].rsplit("/", 1)
        return Topic(kafka_servers=servers, name=name)
    return Topic(path=text)


def _now_ms(text: str | None) -> int:
    if text:
        return iso_utc_to_ms(text)
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)


def build_parser() -> argparse.ArgumentParser:
    """The argument parser with one sub-command per job."""
    parser = argparse.ArgumentParser(prog="jobpulse")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run a report job over a tables folder")
    rep.add_argument("job", nargs="?")
    rep.add_argument("tables_dir", nargs="?")
    rep.add_argument("output", nargs="?")
    rep.add_argument("--format", default="parquet")
    rep.add_argument("--list", action="store_true")

    col = sub.add_parser("collect", help="landed pages -> chunk files")
    col.add_argument("--pages", required=True)
    col.add_argument("--out", required=True)
    col.add_argument("--now")

    pub = sub.add_parser("publish", help="chunk CSV files -> raw topic")
    pub.add_argument("--landing", required=True)
    pub.add_argument("--raw", required=True)
    pub.add_argument("--now")

    stm = sub.add_parser("stream", help="raw topic -> cleansed topic, with counters")
    stm.add_argument("--raw", required=True)
    stm.add_argument("--cleansed", required=True)
    stm.add_argument("--checkpoint", required=True)
    stm.add_argument("--counters")
    stm.add_argument("--starting", default="latest")
    stm.add_argument("--once", action="store_true")

    for name, text in (("load", "cleansed topic -> serving table"), ("rebuild", "drop, recreate and refill")):
        p = sub.add_parser(name, help=text)
        p.add_argument("--cleansed", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--checkpoints", required=True)
        p.add_argument("--database-location")
        if name == "load":
            p.add_argument("--once", action="store_true")
            p.add_argument("--interval", help='store what arrives within this time at once, e.g. "1 hour"')

    mer = sub.add_parser("merge", help="merge the loads of past posting dates")
    mer.add_argument("--table", required=True)
    mer.add_argument("--open-from", type=dt.date.fromisoformat, help="first date left as it is; default: today (UTC)")

    pur = sub.add_parser("purge", help="drop expired date partitions")
    pur.add_argument("--table", required=True)
    pur.add_argument("--as-of")
    pur.add_argument("--days", type=int, default=RETENTION_DAYS)
    return parser


def main(argv=None, spark: SparkSession | None = None) -> None:
    """Run one sub-command; ``spark`` defaults to the active or a new session."""
    args = build_parser().parse_args(argv)
    if args.command == "report" and (args.list or not args.job):
        for name in sorted(report_jobs()):
            print(name)
        return
    spark = spark or SparkSession.builder.appName(f"jobpulse-{args.command}").getOrCreate()
    if args.command == "report":
        result = report_jobs()[args.job](spark, args.tables_dir)
        result.write.mode("errorifexists").format(args.format).save(args.output)
    elif args.command == "collect":
        collect.crawl_pages_to_chunk_files(spark.read.parquet(args.pages), args.out, _now_ms(args.now))
    elif args.command == "publish":
        result = publish.ingest_chunk_files_to_topic(spark, args.landing, parse_topic(args.raw), _now_ms(args.now))
        result.report.show(truncate=False)
    elif args.command == "stream":
        stream = posting_stream.start_posting_stream(
            spark,
            parse_topic(args.raw),
            parse_topic(args.cleansed),
            args.checkpoint,
            counters_path=args.counters,
            starting=args.starting,
            available_now=args.once,
        )
        if args.once:
            posting_stream.run_until_drained(stream)
        else:
            posting_stream.await_posting_stream(stream)
    elif args.command == "load":
        serving_load.create_serving_table(spark, args.table, args.database_location)
        query = serving_load.start_serving_load(
            spark,
            parse_topic(args.cleansed),
            args.table,
            args.checkpoints,
            available_now=args.once,
            interval=args.interval,
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    elif args.command == "rebuild":
        serving_load.rebuild_serving_table(
            spark, parse_topic(args.cleansed), args.table, args.checkpoints, args.database_location
        )
    elif args.command == "merge":
        open_from = args.open_from or dt.datetime.now(dt.timezone.utc).date()
        print("merged", len(serving_load.merge_closed_dates(spark, args.table, open_from)), "dates")
    elif args.command == "purge":
        dropped = serving_load.purge_expired_postings(spark, args.table, _now_ms(args.as_of), args.days)
        print("dropped partitions for", len(dropped), "dates")


if __name__ == "__main__":
    main()
