"""Command-line interface to run jobs, streams and named plans, and query the warehouse in SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackside.functions.times import parse_window_key
from trackside.jobs import refresh, run_state
from trackside.jobs.archive_import import describe_imports, import_archives
from trackside.jobs.as_run_export import export_as_run
from trackside.jobs.backfill import backfill
from trackside.jobs.compaction import compact_windows
from trackside.jobs.json_ingest import ingest_messages
from trackside.jobs.live_ingest import import_history, rerun_windows
from trackside.jobs.stop_history import merge_editions
from trackside.jobs.trip_sketches import update_trip_sketches
from trackside.plans.catalog import plans
from trackside.session import build_session
from trackside.sinks.warehouse import LIVE_TABLES, Warehouse
from trackside.sources.tables import read_table, read_tables, stream_table
from trackside.streaming import (
    alarms,
    editions,
    ingest,
    locations,
    predictions,
    runs,
    windows,
)
from trackside.workspace import temporary_workspace

# Job name -> (job function, input tables passed before the warehouse argument).
JOBS = {
    "import-history": (import_history, LIVE_TABLES),
    "backfill": (backfill, ["feed_snapshots"]),
    "ingest-json": (ingest_messages, ["feed_messages"]),
    "build-run-state": (run_state.build_run_state, ["raw_trips"]),
    "merge-run-state": (run_state.merge_snapshots, ["feed_snapshots"]),
    "merge-stop-history": (merge_editions, ["timetable_archives"]),
    "sketch-trips": (update_trip_sketches, ["raw_stop_time_updates"]),
    "export-as-run": (export_as_run, ["feed_snapshots", "raw_stops"]),
}

# Stream name -> (start function, streaming source tables, static lookup tables).
STREAMS = {
    "ingest": (ingest.start_ingest, ["feed_snapshots"], []),
    "train-locations": (
        locations.start_train_locations,
        ["feed_snapshots"],
        ["raw_stops"],
    ),
    "feed-alarms": (alarms.start_silent_feed_alarms, ["feed_snapshots"], []),
    "service-features": (windows.start_service_features, ["raw_trips"], []),
    "station-alerts": (windows.start_station_alerts, ["raw_trips"], ["raw_stops"]),
    "trip-sessions": (runs.start_trip_sessions, ["raw_trips"], []),
    "stalled-trains": (runs.start_stalled_trains, ["raw_trips"], []),
    "trip-predictions": (predictions.start_trip_predictions, LIVE_TABLES, []),
    "timetable-editions": (
        editions.start_timetable_editions,
        ["timetable_archives"],
        [],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in plans().items():
            print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackside").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_workspace(spark):
        args.run(spark, args)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    refresh.refresh_warehouse(
        args.data, warehouse, args.step or refresh.STEPS, args.archive_folder
    )


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    import_archives(args.folder, warehouse)
    _output_result(describe_imports(warehouse), args)


def _rerun_windows(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshots = read_table(spark, args.data, "feed_snapshots")
    rerun_windows(snapshots, Warehouse(spark, args.warehouse), args.window, args.until)


def _run_compaction(spark: SparkSession, args: argparse.Namespace) -> None:
    for name in LIVE_TABLES:
        compact_windows(Warehouse(spark, args.warehouse).live_table(name))


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, input_tables = JOBS[args.name]
    job(*read_tables(spark, args.data, *input_tables), Warehouse(spark, args.warehouse))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    start_query, stream_tables, lookup_tables = STREAMS[args.name]
    inputs = [stream_table(spark, args.data, name) for name in stream_tables]
    inputs += read_tables(spark, args.data, *lookup_tables)
    start_query(
        *inputs, Warehouse(spark, args.warehouse), args.continuous
    ).awaitTermination()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    refresh.create_views(Warehouse(spark, args.warehouse))
    _output_result(spark.sql(args.statement), args)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    _output_result(plans()[args.name](spark, args.data), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _validate_window_key(key: str) -> str:
    try:
        parse_window_key(key)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return key


def _build_parser() -> argparse.ArgumentParser:
    data_opts, warehouse_opts, output_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data_opts.add_argument("--data", required=True, help="folder of the input tables")
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    output_opts.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_opts.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = argparse.ArgumentParser(prog="trackside", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable | None,
        summary: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    sub = add_command(
        "refresh",
        _run_refresh,
        "load timetables and live feeds",
        data_opts,
        warehouse_opts,
    )
    sub.add_argument(
        "--step", action="append", choices=refresh.STEPS, help="run only this step"
    )
    sub.add_argument(
        "--archive-folder", help="read timetables from this folder of ZIP files"
    )

    sub = add_command(
        "import",
        _run_import,
        "store published ZIP files as they are",
        warehouse_opts,
        output_opts,
    )
    sub.add_argument(
        "folder", help="holds the ZIP files, under any names and subfolders"
    )

    sub = add_command(
        "rerun",
        _rerun_windows,
        "replace five-minute windows",
        data_opts,
        warehouse_opts,
    )
    sub.add_argument(
        "window",
        type=_validate_window_key,
        help="a window key, such as 2026-01-03-14:30",
    )
    sub.add_argument(
        "--until",
        type=_validate_window_key,
        help="go on up to, not including, this window",
    )

    add_command(
        "compact",
        _run_compaction,
        "merge the small files of closed windows",
        warehouse_opts,
    )

    sub = add_command(
        "job", _run_job, "run another batch job", data_opts, warehouse_opts
    )
    sub.add_argument("name", choices=JOBS)

    sub = add_command(
        "stream",
        _run_stream,
        "run a stream over what has landed",
        data_opts,
        warehouse_opts,
    )
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--continuous", action="store_true", help="keep running every five minutes"
    )

    sub = add_command(
        "sql",
        _run_sql,
        "query the raw tables and staging models",
        warehouse_opts,
        output_opts,
    )
    sub.add_argument("statement")

    sub = add_command(
        "plan",
        _run_plan,
        "compute a named result from the input tables",
        data_opts,
        output_opts,
    )
    sub.add_argument(
        "name", choices=plans(), metavar="name", help="see the list command"
    )

    add_command("list", None, "list the named plans")
    return parser
