"""Batch jobs that load a warehouse and return results read back from the tables they wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.jobs import (
    archive_import,
    as_run_export,
    backfill,
    json_ingest,
    refresh,
    run_state,
)
from trackside.jobs.live_ingest import import_history, ingest_live, rerun_windows
from trackside.jobs.stop_history import merge_editions, stop_history_table
from trackside.jobs.timetable_load import load_timetables
from trackside.primitives.unions import union_tagged
from trackside.schemas import INPUT_TABLES
from trackside.sinks.warehouse import LIVE_TABLES, Warehouse
from trackside.sources.archive_folder import land_archives
from trackside.sources.archives import STORED_MEMBERS
from trackside.sources.tables import read_table, read_tables
from trackside.workspace import new_checkpoint_path


def timetable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable archives and return the union of both stored tables."""
    warehouse = Warehouse.scratch(spark)
    load_timetables(read_table(spark, data_dir, "timetable_archives"), warehouse)
    tables = {name: warehouse.timetable_table(name).read() for name in STORED_MEMBERS}
    return union_tagged(tables, "table_name").drop("source_id", "fetched_at")


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest live snapshots into five-minute partitions and return the union of both tables."""
    warehouse = Warehouse.scratch(spark)
    ingest_live(read_table(spark, data_dir, "feed_snapshots"), warehouse)
    return _read_live_tables(warehouse)


def live_window_rerun(
    spark: SparkSession,
    data_dir: str,
    first_key: str = "2026-01-03-14:30",
    end_key: str | None = "2026-01-03-15:30",
) -> DataFrame:
    """Import the history, reprocess a range of windows and summarize each table by window."""
    warehouse = _build_warehouse_with_history(spark, data_dir)
    rerun_windows(
        read_table(spark, data_dir, "feed_snapshots"), warehouse, first_key, end_key
    )
    return (
        _read_live_tables(warehouse)
        .groupBy("table_name", "window_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("trip_id").alias("n_trip_ids"),
            F.min("updated_at").alias("first_updated_at"),
            F.max("updated_at").alias("last_updated_at"),
        )
    )


def live_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history, backfill missing windows and return row counts per window."""
    warehouse = _build_warehouse_with_history(spark, data_dir)
    backfill.backfill(read_table(spark, data_dir, "feed_snapshots"), warehouse)
    return backfill.build_window_report(warehouse)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every load and build the staging models; return the underway trains with stop names."""
    refresh.refresh_warehouse(data_dir, Warehouse.scratch(spark))
    return refresh.get_underway_trains(spark)


def json_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest trips from JSON messages, conform them to the schema and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    json_ingest.ingest_messages(read_table(spark, data_dir, "feed_messages"), warehouse)
    return json_ingest.message_trips_table(warehouse).rows()


def run_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per run from the history, upsert the snapshots and return the table."""
    warehouse = Warehouse.scratch(spark)
    run_state.build_run_state(read_table(spark, data_dir, "raw_trips"), warehouse)
    run_state.merge_snapshots(read_table(spark, data_dir, "feed_snapshots"), warehouse)
    return run_state.run_state_table(warehouse).rows()


def stop_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all timetable editions into an effective-dated history of stop names and positions."""
    warehouse = Warehouse.scratch(spark)
    merge_editions(read_table(spark, data_dir, "timetable_archives"), warehouse)
    return stop_history_table(warehouse).rows()


def published_archive_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import generically named archives from a landing folder and describe each imported column."""
    warehouse = Warehouse.scratch(spark)
    landing_dir = new_checkpoint_path(spark, "landing")
    relative_path = F.format_string("%d/timetable.zip", "archive_id")
    land_archives(
        read_table(spark, data_dir, "timetable_archives"), landing_dir, relative_path
    )
    archive_import.import_archives(landing_dir, warehouse)
    return archive_import.describe_imports(warehouse)


def as_run_timetable_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the as-run service as daily timetable ZIPs and return the exported stop times."""
    warehouse = Warehouse.scratch(spark)
    tables = read_tables(spark, data_dir, "feed_snapshots", "raw_stops")
    as_run_export.export_as_run(*tables, warehouse)
    return as_run_export.read_exported_stop_times(warehouse)


def _build_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    import_history(*read_tables(spark, data_dir, *LIVE_TABLES), warehouse)
    return warehouse


def _read_live_tables(warehouse: Warehouse) -> DataFrame:
    tables = {
        name: warehouse.live_table(name)
        .read()
        .select("window_key", *INPUT_TABLES[name].names)
        for name in LIVE_TABLES
    }
    return union_tagged(tables, "table_name")
