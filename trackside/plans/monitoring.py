"""Health and data quality checks for the feeds, the stored history and the timetable."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import feed_health, quality
from trackside.sinks.warehouse import LIVE_TABLES
from trackside.sources.tables import read_table, read_tables


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods longer than two polling intervals in which a feed published no new data."""
    return feed_health.feed_outages(read_table(spark, data_dir, "feed_snapshots"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency, duplicate snapshots and out-of-order snapshots for each feed."""
    return feed_health.feed_freshness(read_table(spark, data_dir, "feed_snapshots"))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, missing and type-changed trip fields in each publisher's JSON."""
    return feed_health.feed_schema_drift(read_table(spark, data_dir, "feed_messages"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that appeared, moved or disappeared between consecutive snapshots."""
    return feed_health.snapshot_changes(read_table(spark, data_dir, "feed_snapshots"))


def window_calendar(
    spark: SparkSession, data_dir: str, end: datetime = datetime(2026, 1, 4)
) -> DataFrame:
    """Return the row count of every five-minute partition up to ``end``, including empty ones."""
    return quality.window_calendar(read_table(spark, data_dir, "raw_trips"), end)


def live_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the two live tables."""
    return quality.live_table_reconciliation(
        *read_tables(spark, data_dir, *LIVE_TABLES)
    )


def live_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trip rows that fail each data quality check, by day."""
    return quality.live_quality_checks(read_table(spark, data_dir, "raw_trips"))


def unknown_live_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop IDs that appear in the live feeds but not in the timetable."""
    return quality.unknown_live_stops(
        *read_tables(spark, data_dir, *LIVE_TABLES, "raw_stops")
    )


def timetable_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the timetable for dangling references, unusable trips and invalid times."""
    table_names = (
        "raw_stop_times",
        "timetable_trips",
        "raw_stops",
        "shapes",
        "transfers",
    )
    return quality.timetable_integrity(*read_tables(spark, data_dir, *table_names))
