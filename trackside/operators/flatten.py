"""Flatten nested realtime snapshots into rows, with no shuffle, feed filter or deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.feeds import endpoint_updates, stops_left, project_trip_fields
from trackside.schemas import RAW_STOP_TIME_UPDATES, RAW_TRIPS


def explode_trips(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one row per trip with ``fields`` (all by default) and a zero-based ``trip_position``.

    Snapshot-level columns are preserved, with ``last_generated`` renamed to ``updated_at``.
    """
    trips = project_trip_fields(*fields) if fields else F.col("trips")
    snapshot_cols = [name for name in snapshots.columns if name != "trips"]
    return (
        snapshots.select(
            *snapshot_cols, F.posexplode(trips).alias("trip_position", "trip")
        )
        .select(*snapshot_cols, "trip_position", "trip.*")
        .withColumnRenamed("last_generated", "updated_at")
    )


def flatten_trips(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one ``raw_trips`` row per trip, with the lineage columns in ``keep`` first."""
    return (
        explode_trips(snapshots)
        .withColumn("num_stops_left", stops_left("stop_time_updates"))
        .select(*keep, *RAW_TRIPS.names)
    )


def flatten_stop_updates(
    snapshots: DataFrame, keep: Sequence[str] = (), endpoints_only: bool = False
) -> DataFrame:
    """A ``raw_stop_time_updates`` row for every prediction, or for each trip's first and last.

    ``keep`` may name snapshot columns, ``trip_position`` and ``update_position``.
    """
    updates = (
        endpoint_updates("stop_time_updates") if endpoints_only else "stop_time_updates"
    )
    return (
        explode_trips(snapshots, "trip_id", "stop_time_updates")
        .select("*", F.posexplode(updates).alias("update_position", "update"))
        .select("*", "update.*")
        .select(*keep, *RAW_STOP_TIME_UPDATES.names)
    )


def build_realtime_tables(
    snapshots: DataFrame, keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Flatten ``snapshots`` into rows for the two realtime tables, keyed by table name."""
    return {
        "raw_trips": flatten_trips(snapshots, keep),
        "raw_stop_time_updates": flatten_stop_updates(
            snapshots, keep, endpoints_only=True
        ),
    }


def trip_summary(snapshots: DataFrame) -> DataFrame:
    """Return each trip's service (route), direction and number of remaining stops."""
    return explode_trips(
        snapshots, "route_id", "direction", "stop_time_updates"
    ).select(
        "snapshot_id",
        "trip_position",
        F.col("route_id").alias("service"),
        "direction",
        stops_left("stop_time_updates").alias("stops_left"),
    )
