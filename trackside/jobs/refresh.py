"""Main entry point for refreshing a warehouse: timetables, then live feeds, then staging models."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from trackside.jobs.live_ingest import ingest_live
from trackside.jobs.timetable_load import load_timetables
from trackside.operators.editions import current_stops
from trackside.operators.staging import staging_views
from trackside.operators.stops import with_stop_name
from trackside.sinks.warehouse import LIVE_TABLES, Warehouse
from trackside.sources.archive_folder import scan_archives
from trackside.sources.snapshots import scan_snapshots
from trackside.sources.tables import read_table, table_path

STEPS = ("timetables", "live", "staging")


def refresh_warehouse(
    data_dir: str,
    warehouse: Warehouse,
    steps: Collection[str] = STEPS,
    archive_folder: str | None = None,
) -> None:
    """Run the selected ``steps`` in dependency order. Safe to rerun after a failure.

    Reads the ``timetable_archives`` and ``feed_snapshots`` tables in ``data_dir``. If
    ``archive_folder`` is set, timetables are read from the ZIP files in that folder instead.
    """
    if unknown_steps := sorted(set(steps) - set(STEPS)):
        raise ValueError(f"unknown steps {unknown_steps}; choose from {list(STEPS)}")
    spark = warehouse.spark
    if "timetables" in steps:
        if archive_folder:
            archives = scan_archives(spark, archive_folder)
        else:
            archives = read_table(spark, data_dir, "timetable_archives")
        load_timetables(archives, warehouse)
    if "live" in steps:
        ingest_live(
            scan_snapshots(spark, table_path(data_dir, "feed_snapshots")), warehouse
        )
    if "staging" in steps:
        create_views(warehouse)


def create_views(warehouse: Warehouse) -> None:
    """Register the raw tables and staging models as SQL views in the current session.

    The ``raw_stops`` view is deduplicated to the latest version of each stop, so joins on it never
    fan out. Raises ``ValueError`` if a raw table has not been written yet.
    """
    tables = {name: warehouse.live_table(name) for name in LIVE_TABLES}
    tables |= {
        name: warehouse.timetable_table(name)
        for name in ("raw_stops", "raw_stop_times")
    }
    raw_tables = {
        name: table.read() for name, table in tables.items() if table.exists()
    }
    if "raw_stops" in raw_tables:
        raw_tables["raw_stops"] = current_stops(raw_tables["raw_stops"])
    staging_views(raw_tables)


def get_underway_trains(spark: SparkSession) -> DataFrame:
    """Query the registered views for all observations of underway trains, with their stop names."""
    observations = spark.table("stg_trips").select(
        "updated_at",
        "trip_id",
        "route_id",
        "direction",
        "location",
        "location_status",
        "num_stops_left",
    )
    return with_stop_name(observations, spark.table("raw_stops"), "location")
