"""Plans for analyzing runs, services and stops in the stored real-time history."""

from pyspark.sql import DataFrame, SparkSession

from trackside.jobs.stop_history import merge_editions, stop_history_table
from trackside.jobs.trip_sketches import trip_sketches_table, update_trip_sketches
from trackside.operators import runs, services, sketches
from trackside.operators.editions import with_historic_stop_name
from trackside.schemas import RUN_KEY
from trackside.sinks.warehouse import Warehouse
from trackside.sources.tables import read_table, read_tables


def service_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with one row per route and snapshot."""
    return services.service_features(read_table(spark, data_dir, "raw_trips"))


def service_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per route and five-minute window, with lags and trailing means."""
    return services.service_feature_history(read_table(spark, data_dir, "raw_trips"))


def service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily service and alerts by route and direction, with subtotals and a grand total."""
    return services.service_rollup(read_table(spark, data_dir, "raw_trips"))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each route's alerts into episodes, with their duration and affected trip counts."""
    return services.alert_episodes(read_table(spark, data_dir, "raw_trips"))


def trip_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one lifecycle record per train run."""
    return runs.trip_runs(read_table(spark, data_dir, "raw_trips"))


def next_and_final_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next and final stop of each underway trip per snapshot."""
    tables = read_tables(
        spark, data_dir, "raw_trips", "raw_stop_time_updates", "raw_stops"
    )
    return runs.next_and_final_stops(*tables)


def train_locations_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each train's last known location at 15-minute intervals."""
    return runs.train_locations_replay(
        *read_tables(spark, data_dir, "raw_trips", "raw_stops")
    )


def stalled_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least ten minutes in which an underway train did not move."""
    return runs.stalled_trains(*read_tables(spark, data_dir, "raw_trips", "raw_stops"))


def abandoned_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that dropped out of an active feed with at least five stops remaining."""
    return runs.abandoned_runs(*read_tables(spark, data_dir, "raw_trips", "raw_stops"))


def historic_stop_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each underway observation with its stop name as of the observation time."""
    warehouse = Warehouse.scratch(spark)
    merge_editions(read_table(spark, data_dir, "timetable_archives"), warehouse)
    underway_trips = read_table(spark, data_dir, "raw_trips").filter("underway")
    observations = underway_trips.select("updated_at", *RUN_KEY, "route_id", "location")
    return with_historic_stop_name(
        observations, stop_history_table(warehouse).rows(), "location"
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips per stop, daily and overall, from stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    update_trip_sketches(
        read_table(spark, data_dir, "raw_stop_time_updates"), warehouse
    )
    return sketches.approx_distinct_trips(trip_sketches_table(warehouse).rows())


def approx_position_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reported position age for each route."""
    return sketches.approx_position_age(read_table(spark, data_dir, "raw_trips"))


def approx_frequent_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stops that account for at least 0.1% of all predictions, with estimated counts."""
    return sketches.approx_frequent_stops(
        read_table(spark, data_dir, "raw_stop_time_updates")
    )
