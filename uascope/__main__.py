"""Command-line entry for scheduled runs: ``python -m uascope <command> ...``.

Commands:
  refresh  build or extend the lookup table from an event table (full when missing,
           incremental otherwise); prints what the run did as one JSON line
  resume   finish a run from the manifest it recorded
  stream   keep the lookup current from a folder of event files (available-now trigger)
  run      run one job of ``uascope.jobs`` over a folder of tables and store its result

Settings that a serverless deployment would take from environment variables are
arguments here; Spark settings (master, spark.checkpoint.dir, ...) come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from uascope.plans.refresh import EventSource, refresh_lookup, resume_refresh
from uascope.schema import BATCH_SIZE
from uascope.session import build_session, work_path
from uascope.sources.tables import read_source
from uascope.streaming.jobs import event_stream, stream_lookup


def _source(args: argparse.Namespace) -> EventSource:
    return EventSource(args.ua_col, args.ts_col, args.partition_col, args.partition_is_date)


def _add_source_args(p: argparse.ArgumentParser) -> None:
    p.add_argument("--ua-col", default="context_user_agent", help="agent column or nested path")
    p.add_argument("--ts-col", default="ts", help="event time column")
    p.add_argument("--partition-col", default="received_at", help="receipt time or date column")
    p.add_argument("--partition-is-date", action="store_true", help="the partition column is a date")


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="python -m uascope", description=__doc__.split("\n")[0])
    sub = top.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="full or incremental lookup build")
    refresh.add_argument("--events", required=True, help="event table name or Parquet path")
    refresh.add_argument("--table", required=True, help="destination lookup table, e.g. db.lookup")
    refresh.add_argument("--namespace-location", help="location for a namespace that must be created")
    refresh.add_argument("--no-cutoff", action="store_true", help="repair run: skip the day cutoff")
    refresh.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    refresh.add_argument("--manifest", help="folder to record the run's cutoff for a later resume")
    _add_source_args(refresh)

    resume = sub.add_parser("resume", help="finish an interrupted run")
    resume.add_argument("--events", required=True)
    resume.add_argument("--manifest", required=True)
    resume.add_argument("--batch-size", type=int, default=BATCH_SIZE)
    _add_source_args(resume)

    stream = sub.add_parser("stream", help="streaming lookup maintenance")
    stream.add_argument("--events-dir", required=True, help="folder of event Parquet files")
    stream.add_argument("--glob", default="*.parquet", help="file name pattern inside the folder")
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", help="streaming checkpoint folder (default: in the shared folder)")
    _add_source_args(stream)

    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(job_names()), metavar="JOB", help="a job of uascope.jobs")
    run.add_argument("--folder", required=True, help="folder holding tracks, page_views, device_lookup, ...")
    run.add_argument("--out", required=True, help="where to write the job's result as Parquet")
    return top


def job_names() -> list[str]:
    """Functions of ``uascope.jobs`` that take (spark, folder) and return a DataFrame."""
    from uascope import jobs

    names = []
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "folder"]:
                names.append(name)
    return names


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    spark = build_session(app_name=f"uascope-{args.command}")
    if args.command == "refresh":
        events = read_source(spark, args.events)
        result = refresh_lookup(
            spark,
            events,
            args.table,
            _source(args),
            namespace_location=args.namespace_location,
            use_cutoff=not args.no_cutoff,
            batch_size=args.batch_size,
            manifest=args.manifest,
        )
        report = {
            "mode": result.mode,
            "namespace_created": result.namespace_created,
            "agents": result.agents,
            "batches": result.batches,
        }
    elif args.command == "resume":
        result = resume_refresh(spark, read_source(spark, args.events), args.manifest, _source(args), args.batch_size)
        report = {"mode": result.mode, "agents": result.agents, "batches": result.batches}
    elif args.command == "run":
        from uascope import jobs

        result = getattr(jobs, args.job)(spark, args.folder)
        result.write.mode("errorifexists").parquet(args.out)
        report = {"mode": "run", "job": args.job, "out": args.out}
    else:
        checkpoint = args.checkpoint or work_path(spark, "stream-checkpoint")
        stream_lookup(spark, event_stream(spark, args.events_dir, args.glob), args.table, checkpoint, _source(args))
        report = {"mode": "stream", "table": args.table, "checkpoint": checkpoint}
    print(json.dumps(report))
    return report


if __name__ == "__main__":
    main(sys.argv[1:])
