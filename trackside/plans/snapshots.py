"""Current-state and flattened views of the live feed snapshots."""

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import current, flatten, map_positions
from trackside.sources.tables import read_table, read_tables


def train_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current location of every train, with a readable stop name."""
    return current.train_locations(
        *read_tables(spark, data_dir, "feed_snapshots", "raw_stops")
    )


def train_map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each current train's map coordinates along the track between two stops."""
    table_names = (
        "feed_snapshots",
        "raw_stops",
        "raw_stop_times",
        "timetable_trips",
        "shapes",
    )
    return map_positions.train_map_positions(
        *read_tables(spark, data_dir, *table_names)
    )


def arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next three arrivals at each platform."""
    return current.arrival_board(
        *read_tables(spark, data_dir, "feed_snapshots", "raw_stops")
    )


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest snapshot and its lag behind the other feeds in its system."""
    return current.feed_lag(read_table(spark, data_dir, "feed_snapshots"))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service, direction and remaining stop count of each trip in the snapshots."""
    return flatten.trip_summary(read_table(spark, data_dir, "feed_snapshots"))


def flatten_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots to one row per trip, keeping the snapshot ID and position for lineage."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    return flatten.flatten_trips(snapshots, keep=["snapshot_id", "trip_position"])


def all_stop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshots to one row per stop time update."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    lineage_cols = ["snapshot_id", "trip_position", "update_position"]
    return flatten.flatten_stop_updates(snapshots, keep=lineage_cols)


def endpoint_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's first and last stop time updates, which are the ones ingestion stores."""
    snapshots = read_table(spark, data_dir, "feed_snapshots")
    lineage_cols = ["snapshot_id", "trip_position"]
    return flatten.flatten_stop_updates(
        snapshots, keep=lineage_cols, endpoints_only=True
    )
