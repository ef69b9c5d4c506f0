"""Current network state, derived from each feed's latest snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.feeds import FEEDS, in_feeds, trip_count, project_trip_fields
from trackside.functions.times import seconds_between
from trackside.operators.flatten import explode_trips
from trackside.operators.stops import with_stop_name
from trackside.primitives.ordered import get_latest_rows, get_top_n_per_group
from trackside.schemas import FEED_KEY

LOCATION_FIELDS = ("trip_id", "route_id", "direction", "location", "location_status")


def latest_snapshots(
    snapshots: DataFrame, feeds: Sequence[str] = FEEDS, payload: Column | str = "trips"
) -> DataFrame:
    """Return each feed's latest snapshot by timestamp, then id, even if it has no trips.

    ``payload`` is the only column kept besides the ids and timestamp. Prune it where possible: it
    is read for every snapshot, although only each task's latest rows are shuffled.
    """
    timestamped = snapshots.filter(in_feeds(feeds) & all_not_null("last_generated"))
    projected = timestamped.select(*FEED_KEY, "snapshot_id", "last_generated", payload)
    return get_latest_rows(projected, FEED_KEY, "last_generated", "snapshot_id")


def feed_lag(snapshots: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Return each feed's latest snapshot, its trip count and its lag behind the system's latest."""
    system_latest = F.max("last_generated").over(Window.partitionBy("system_id"))
    return latest_snapshots(snapshots, feeds, trip_count().alias("n_trips")).withColumn(
        "seconds_behind", seconds_between("last_generated", system_latest)
    )


def current_trips(
    snapshots: DataFrame, fields: Sequence[str], feeds: Sequence[str]
) -> DataFrame:
    """Return the given ``fields`` for every trip in each feed's latest snapshot."""
    return explode_trips(
        latest_snapshots(snapshots, feeds, project_trip_fields(*fields).alias("trips"))
    )


def train_locations(
    snapshots: DataFrame, raw_stops: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the current location and stop name of every underway train.

    Snapshots are ranked before flattening, so trains no longer listed by their feed are excluded.
    Feeds reference platforms, so names are looked up in all stops, not just stations. Trains at
    unknown stops are kept with a null name.
    """
    return (
        current_trips(snapshots, [*LOCATION_FIELDS, "underway"], feeds)
        .filter("underway")
        .select(*FEED_KEY, "updated_at", *LOCATION_FIELDS)
        .transform(with_stop_name, raw_stops, "location")
    )


def arrival_board(
    snapshots: DataFrame,
    raw_stops: DataFrame,
    n_trains: int = 3,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Return the next ``n_trains`` trips per platform, each at its earliest upcoming arrival."""
    earliest_arrival = F.min(
        F.struct("arrival", F.isnull("route_id").alias("unrouted"), "route_id")
    )
    upcoming_arrivals = (
        current_trips(snapshots, ["trip_id", "route_id", "stop_time_updates"], feeds)
        .select("updated_at", "trip_id", "route_id", F.inline("stop_time_updates"))
        .filter(
            all_not_null("trip_id", "stop_id")
            & (F.col("arrival") >= F.col("updated_at"))
        )
        .groupBy("stop_id", "trip_id")
        .agg(earliest_arrival.alias("soonest"))
        .select("stop_id", "trip_id", "soonest.route_id", "soonest.arrival")
    )
    return (
        get_top_n_per_group(
            upcoming_arrivals, ["stop_id"], ["arrival", "trip_id"], n_trains
        )
        .transform(with_stop_name, raw_stops)
        .select("stop_id", "position", "stop_name", "trip_id", "route_id", "arrival")
    )
