"""Ingest transit feeds and timetables into a store, and run jobs over it."""

import argparse
import inspect
import logging
import typing
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopwise.jobs.compaction import compact
from stopwise.jobs.refresh import refresh_schedule
from stopwise.jobs.upkeep import LIVE_FOLDER, vacuum_store, register_store
from stopwise.operators.flatten import flatten_feed
from stopwise.operators.subset import DEFAULT_AGENCY
from stopwise.plans.catalog import Job, all_jobs
from stopwise.session import build_session
from stopwise.sources.landing import scan_schedule_archives, stream_feed_snapshots
from stopwise.sources.tables import Tables
from stopwise.storage.realtime import RealtimeStore
from stopwise.storage.schedule import ScheduleStore
from stopwise.streaming import monitors
from stopwise.streaming.ingest import Payloads, ingest_once, ingest_stream
from stopwise.streaming.runner import (
    DEFAULT_INTERVAL_SECONDS,
    MIN_INTERVAL_SECONDS,
    stop_streams_on_signal,
)

log = logging.getLogger(__name__)

# Each live table's function and the inputs that it takes.
_MONITORS = {
    "route_delays": (monitors.watch_route_delays, "trip_updates", "routes"),
    "delay_incidents": (monitors.watch_delay_incidents, "trip_updates"),
    "vehicle_state": (monitors.watch_vehicle_state, "vehicle_positions"),
    "distinct_reports": (monitors.watch_distinct_reports, "vehicle_positions"),
    "vehicle_sessions": (monitors.watch_vehicle_sessions, "vehicle_positions"),
    "trip_vehicles": (
        monitors.watch_trips_with_vehicles,
        "trip_updates",
        "vehicle_positions",
    ),
    "alert_changes": (monitors.watch_alert_changes, "alert_payloads"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Ctrl-C or a termination signal stops a following one cleanly."""
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        print(_describe_job(options.job) if options.job else _format_job_list())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if getattr(options, "follow", None) is not None:
        stop_streams_on_signal(spark)
    result = options.command(spark, options)
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=60)


def _format_job_list() -> str:
    jobs = sorted(all_jobs().items())
    return "\n".join(
        f"{name:32} {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
    )


def _describe_job(name: str) -> str:
    job = all_jobs()[name]
    parameters = list(inspect.signature(job).parameters.values())[2:]
    defaults = " ".join(f"{each.name}={each.default!r}" for each in parameters)
    return f"{inspect.getdoc(job)}\n\nParameters: {defaults or 'none'}"


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Store the realtime payloads that are waiting in a landing folder."""
    payloads = Payloads.from_landing(spark, options.landing, options.archive)
    store = RealtimeStore(spark, options.store, options.null_routes)
    if options.follow is None:
        return ingest_once(payloads, store, options.strict)
    return ingest_stream(payloads, store, options.follow, options.strict)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace the stored timetables from the archives in a landing folder."""
    store = ScheduleStore(spark, options.store)
    sizes = refresh_schedule(
        scan_schedule_archives(spark, options.landing), store, options.agency
    )
    store.rejections.read().show(options.rows, truncate=False)
    return sizes


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Sort a store that nothing is writing to, and print the folders that it no longer uses."""
    store = RealtimeStore(spark, options.store)
    for name, table in store.tables.items():
        log.info("%s: rewrote %d partitions", name, compact(table))
    store.settle()
    _leftovers(spark, options)


def _leftovers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the bytes and path of each folder that a store no longer uses, for you to delete."""
    for leftover in vacuum_store(spark, options.store):
        if leftover.bytes_left:
            print(leftover.bytes_left, leftover.path, sep="\t")


def _register(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Name a store's tables in a database of the catalog, and keep them current from now on."""
    return spark.sql(
        f"SHOW TABLES IN {register_store(spark, options.store, options.database)}"
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep the table <store>/live/<monitor> current from a landing folder."""

    def source(name: str) -> DataFrame:
        if name == "routes":
            return Tables(spark, options.store)["routes"]
        if name == "alert_payloads":
            return stream_feed_snapshots(spark, options.landing, "alerts")
        return flatten_feed(stream_feed_snapshots(spark, options.landing, name), name)

    watch, *inputs = _MONITORS[options.monitor]
    path = f"{options.store}/{LIVE_FOLDER}/{options.monitor}"
    return watch(*map(source, inputs), path, options.follow).result()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made jobs over a store or a folder of Parquet tables."""
    job = all_jobs()[options.job]
    return job(spark, options.data, **parse_job_parameters(job, options.parameters))


def parse_job_parameters(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Convert ``name=value`` texts to the types that the job declares. No value means None."""
    declared = typing.get_type_hints(job)
    readers = {
        int: int,
        float: float,
        bool: lambda text: text.lower() == "true",
        Sequence[str] | None: lambda text: text.split(","),
    }
    parameters = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in declared:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        parameters[name] = readers.get(declared[name], str)(text) if text else None
    return parameters


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stopwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    jobs = commands.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    jobs.set_defaults(command=None)
    jobs.add_argument("job", nargs="?", choices=sorted(all_jobs()), metavar="JOB")

    def add(command, *folders: str, follows: bool = False) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text)
        added.set_defaults(command=command)
        for folder in folders:
            added.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        added.add_argument(
            "--master", help="where Spark runs, if not started by spark-submit"
        )
        added.add_argument(
            "--save", metavar="FOLDER", help="write the result as new Parquet"
        )
        added.add_argument(
            "--rows", type=int, default=40, help="rows of the result to show"
        )
        if follows:
            added.add_argument(
                "--follow",
                type=int,
                nargs="?",
                const=DEFAULT_INTERVAL_SECONDS,
                metavar="SECONDS",
                help=f"repeat until stopped (default %(const)s, at least {MIN_INTERVAL_SECONDS})",
            )
        return added

    ingest = add(_ingest, "landing", "store", follows=True)
    ingest.add_argument(
        "--strict", action="store_true", help="fail on a malformed payload"
    )
    ingest.add_argument(
        "--archive", metavar="FOLDER", help="move ingested payloads there"
    )
    ingest.add_argument(
        "--null-routes",
        choices=["distinct", "equal"],
        default="distinct",
        help="store an alert without a route on every poll (distinct) or once (equal)",
    )
    add(_refresh, "landing", "store").add_argument("--agency", default=DEFAULT_AGENCY)
    add(_compact, "store")
    add(_leftovers, "store")
    add(_register, "store").add_argument("database")
    add(_watch, "landing", "store", follows=True).add_argument(
        "monitor", choices=_MONITORS
    )
    run = add(_run, "data")
    run.add_argument("job", choices=sorted(all_jobs()), metavar="JOB")
    run.add_argument("parameters", nargs="*", metavar="NAME=VALUE")
    return parser
