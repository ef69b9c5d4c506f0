"""Scheduled service analytics derived from the loaded timetable."""

from pyspark.sql import DataFrame, SparkSession

from trackside.functions import gtfs
from trackside.operators import connections, line_diagrams, overlap, timetable
from trackside.sources.tables import read_table, read_tables

_TIMETABLE_TABLES = ("raw_stop_times", "timetable_trips")


def filter_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop times whose trip ID contains ``_6``."""
    return timetable.filter_trip_ids(read_table(spark, data_dir, "raw_stop_times"))


def trip_id_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the short trip ID used by the live feeds to each stop time."""
    stop_times = read_table(spark, data_dir, "raw_stop_times")
    return stop_times.withColumn("id", gtfs.trip_id_suffix("trip_id"))


def fill_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop time in seconds, imputing times missing from the timetable."""
    return timetable.fill_stop_times(read_table(spark, data_dir, "raw_stop_times"))


def scheduled_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and scheduled running times for each stop-to-stop segment."""
    return timetable.scheduled_run_times(read_table(spark, data_dir, "raw_stop_times"))


def scheduled_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first train, last train and scheduled headways per route and stop."""
    return timetable.scheduled_frequency(
        *read_tables(spark, data_dir, *_TIMETABLE_TABLES)
    )


def stop_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's stopping patterns, most frequent first."""
    return timetable.stop_patterns(*read_tables(spark, data_dir, *_TIMETABLE_TABLES))


def peak_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently scheduled trains on each route."""
    return timetable.peak_trains(*read_tables(spark, data_dir, *_TIMETABLE_TABLES))


def route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of routes that share at least 10% of their stops."""
    return overlap.route_overlap(*read_tables(spark, data_dir, *_TIMETABLE_TABLES))


def busiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by scheduled stop count for each service day type."""
    return timetable.busiest_stations(
        *read_tables(spark, data_dir, *_TIMETABLE_TABLES, "raw_stops")
    )


def route_line_diagrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's stations in line diagram order, with their branches."""
    tables = read_tables(spark, data_dir, *_TIMETABLE_TABLES, "raw_stops")
    return line_diagrams.route_line_diagrams(*tables)


def transfer_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scheduled wait for the next train after each walking transfer."""
    tables = read_tables(spark, data_dir, *_TIMETABLE_TABLES, "raw_stops", "transfers")
    return connections.transfer_connections(*tables)
