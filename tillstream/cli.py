"""Generate shop events, run streaming jobs on them, and analyse recorded tables."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.draws import DEFAULT_SEED
from tillstream.plans.catalog import PLANS
from tillstream.schema import EVENT_COLUMNS
from tillstream.session import build_session
from tillstream.sources import json_files, synthetic, ticks
from tillstream.storage.paths import StoragePath
from tillstream.streaming.catalog import JOBS, build_jobs, run_until
from tillstream.streaming.core import json_export_job
from tillstream.streaming.job import StreamJob, drain_concurrently

# Default demo feed rate: one file of 50 events every 5 seconds.
FEED_EVENTS_PER_SECOND = 10
FEED_INTERVAL = timedelta(seconds=5)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Arguments are validated before a Spark session is started."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_command()
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillstream").setLevel(logging.INFO)
    # Py4J logs a traceback for every batch interrupted by shutdown. Real failures are still raised.
    logging.getLogger("py4j").setLevel(logging.CRITICAL)
    if spark is None:
        spark = build_session(args.master)
        spark.sparkContext.setLogLevel(args.log_level)
    try:
        args.action(spark, args)
    except (ValueError, AnalysisException) as error:
        raise SystemExit(f"tillstream: {error}") from error


def _list_command() -> None:
    builders = {name: spec.build for name, spec in JOBS.items()}
    for title, entries in (
        ("Jobs, for run and show", builders),
        ("Plans, for plan", PLANS),
    ):
        print(f"{title}:")
        for name, func in entries.items():
            print(f"  {name:30}{inspect.getdoc(func).splitlines()[0]}")


def _generate_command(spark: SparkSession, args: argparse.Namespace) -> None:
    start = args.start if args.start.tzinfo else args.start.replace(tzinfo=UTC)
    events = synthetic.shop_events(
        ticks.tick_range(spark, args.count, start, args.rate), args.seed
    )
    json_files.write_json_events(
        events.select(*EVENT_COLUMNS), args.folder, args.rows_per_file
    )


def _feed_command(spark: SparkSession, args: argparse.Namespace) -> None:
    events = synthetic.shop_events(ticks.live_ticks(spark, args.rate), args.seed)
    job = json_export_job(events, f"{args.home}/feed", args.folder, args.rows_per_file)
    _run_live({"feed": job}, args)


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    events = None
    if args.input:
        if args.once:
            _require_path(StoragePath(spark, args.input))
        # A streaming job may start before any producer has created the input directory.
        StoragePath(spark, args.input).make_folder()
        events = json_files.stream_json_events(
            spark,
            args.input,
            with_landing_time=True,
            max_files_per_batch=args.max_files,
        )
    option_names = ("size", "slide", "delay", "repair_every", "buckets")
    cli_options = {name: getattr(args, name) for name in option_names}
    jobs = build_jobs(
        args.jobs,
        args.home,
        events=events,
        ticks=ticks.live_ticks(spark, args.rate),
        printing=args.print,
        options={
            name: value for name, value in cli_options.items() if value is not None
        },
    )
    if args.once:
        drain_concurrently(jobs.values())
    else:
        _run_live(jobs, args)


def _show_command(spark: SparkSession, args: argparse.Namespace) -> None:
    _require_path(StoragePath(spark, args.home) / args.job)
    # The job is built only to resolve its output schema; its input is never read.
    ticks_df = ticks.live_ticks(spark)
    events = synthetic.shop_events(ticks_df).selectExpr(
        *EVENT_COLUMNS, "event_time AS landed_at"
    )
    jobs = build_jobs([args.job], args.home, events=events, ticks=ticks_df)
    _write_or_show(jobs[args.job].read(), args)


def _plan_command(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(PLANS[args.plan](spark, args.data), args)


def _require_path(path: StoragePath) -> None:
    if not path.exists():
        raise ValueError(f"{path} does not exist")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _run_live(jobs: Mapping[str, StreamJob], args: argparse.Namespace) -> None:
    with _stop_signal(args.stop_after) as stop:
        run_until(jobs, stop, args.every)


@contextmanager
def _stop_signal(after: timedelta | None) -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT, on SIGTERM, or when the optional timeout expires."""
    stop = threading.Event()
    timer = threading.Timer(after.total_seconds() if after else 0, stop.set)
    handlers = {
        n: signal.signal(n, lambda *_: stop.set())
        for n in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        if after is not None:
            timer.start()
        yield stop
    finally:
        timer.cancel()
        for signum, handler in handlers.items():
            signal.signal(signum, handler)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillstream", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (default: ERROR)"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs and plans")

    generate = commands.add_parser(
        "generate", help="write any number of synthetic events at once"
    )
    generate.set_defaults(action=_generate_command)
    _add_synthetic_arguments(generate, json_files.BULK_ROWS_PER_FILE)
    generate.add_argument(
        "--count", type=int, required=True, help="the number of events"
    )
    generate.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the ISO-8601 time of the first event (default: now)",
    )

    feed = commands.add_parser(
        "feed", help="keep landing synthetic events until stopped"
    )
    feed.set_defaults(action=_feed_command)
    _add_synthetic_arguments(feed, json_files.ROWS_PER_FILE)
    _add_live_arguments(feed, FEED_INTERVAL)

    run = commands.add_parser(
        "run", help="run streaming jobs side by side until stopped"
    )
    run.set_defaults(action=_run_command)
    run.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    _add_live_arguments(run, None)
    run.add_argument("--input", help="the folder of JSON Lines files to watch")
    run.add_argument(
        "--print", action="store_true", help="print the batches and store nothing"
    )
    run.add_argument(
        "--once", action="store_true", help="work off the present files, then stop"
    )
    run.add_argument("--max-files", type=int, help="the most files in one batch")
    run.add_argument(
        "--rate", type=int, default=ticks.TICKS_PER_SECOND, help="ticks per second"
    )
    run.add_argument(
        "--window", dest="size", type=_parse_seconds, help="in seconds (default: 300)"
    )
    run.add_argument(
        "--slide", type=_parse_seconds, help="window slide in seconds (default: 60)"
    )
    run.add_argument(
        "--delay", type=_parse_seconds, help="watermark delay in seconds (default: 60)"
    )
    run.add_argument(
        "--repair-every", type=int, help="batches between count repairs (default: 12)"
    )
    run.add_argument(
        "--buckets", type=int, help="hash buckets of a new keyed table (default: 8)"
    )

    show = commands.add_parser("show", help="read what a job has stored")
    show.set_defaults(action=_show_command)
    show.add_argument("job", choices=JOBS, metavar="JOB")
    show.add_argument("--home", required=True, help="the folder that was given to run")
    _add_result_arguments(show)

    plan = commands.add_parser("plan", help="run one analysis over recorded tables")
    plan.set_defaults(action=_plan_command)
    plan.add_argument("plan", choices=PLANS, metavar="PLAN")
    plan.add_argument("--data", required=True, help="the folder of Parquet tables")
    _add_result_arguments(plan)
    return parser


def _add_synthetic_arguments(
    parser: argparse.ArgumentParser, rows_per_file: int
) -> None:
    parser.add_argument("folder", help="where the JSON Lines files go")
    parser.add_argument(
        "--rate", type=int, default=FEED_EVENTS_PER_SECOND, help="events a second"
    )
    parser.add_argument("--rows-per-file", type=int, default=rows_per_file)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_live_arguments(
    parser: argparse.ArgumentParser, interval: timedelta | None
) -> None:
    parser.add_argument(
        "--home", required=True, help="the folder for checkpoints and output"
    )
    parser.add_argument(
        "--every", type=_parse_seconds, default=interval, help="seconds between batches"
    )
    parser.add_argument(
        "--stop-after", type=_parse_seconds, help="stop after this many seconds"
    )


def _add_result_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many rows to print"
    )
