"""Observed service performance: punctuality, headways, running times and prediction errors."""

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import headways, punctuality
from trackside.sources.tables import read_table, read_tables

_LIVE_AND_PLANNED_TABLES = (
    "raw_trips",
    "raw_stop_time_updates",
    "timetable_trips",
    "raw_stop_times",
)


def trip_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's trips with the timetable as matched, missing or unscheduled."""
    return punctuality.trip_matching(
        *read_tables(spark, data_dir, "raw_trips", "timetable_trips")
    )


def schedule_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's delay at its recorded stops."""
    return punctuality.schedule_deviation(
        *read_tables(spark, data_dir, *_LIVE_AND_PLANNED_TABLES)
    )


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily on-time performance at the terminus."""
    return punctuality.on_time_performance(
        *read_tables(spark, data_dir, *_LIVE_AND_PLANNED_TABLES)
    )


def lateness_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay added on the approach to each stop, by route."""
    return punctuality.lateness_hotspots(_load_lateness_profile(spark, data_dir))


def knock_on_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late run through the preceding trains to its root-cause incident."""
    return punctuality.knock_on_attribution(_load_lateness_profile(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's arrival prediction error by stop and prediction horizon."""
    return punctuality.prediction_accuracy(
        read_table(spark, data_dir, "raw_stop_time_updates")
    )


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every arrival at each stop with its headway to the previous train."""
    return headways.observed_headways(read_table(spark, data_dir, "feed_snapshots"))


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bunching and expected passenger wait time per route and stop."""
    return headways.headway_regularity(read_table(spark, data_dir, "feed_snapshots"))


def excess_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute passenger wait time in excess of the scheduled wait, per route and stop."""
    tables = read_tables(
        spark, data_dir, "feed_snapshots", "raw_stop_times", "timetable_trips"
    )
    return headways.excess_wait_time(*tables)


def observed_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed stop-to-stop running times."""
    return headways.observed_run_times(read_table(spark, data_dir, "feed_snapshots"))


def _load_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuality.lateness_profile(
        *read_tables(spark, data_dir, *_LIVE_AND_PLANNED_TABLES)
    )
