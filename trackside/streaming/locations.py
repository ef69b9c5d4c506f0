"""A live table of current train locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions import all_not_null
from trackside.functions.feeds import FEEDS, in_feeds, project_trip_fields
from trackside.operators.current import LOCATION_FIELDS
from trackside.operators.flatten import explode_trips
from trackside.operators.stops import with_stop_name
from trackside.schemas import FEED_KEY, STRING, TIMESTAMP, build_schema
from trackside.sinks.tables import Table, partition_by_bucket
from trackside.sinks.warehouse import LIVE_LINEAGE, Warehouse
from trackside.streaming.runner import start_upserts

_SYSTEM_BUCKETS = 16

TRAIN_LOCATIONS = build_schema(
    LIVE_LINEAGE,
    updated_at=TIMESTAMP,
    **dict.fromkeys(LOCATION_FIELDS, STRING),
    stop_name=STRING
)


def train_locations_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "train_locations",
        TRAIN_LOCATIONS,
        partition_by_bucket("system_id", _SYSTEM_BUCKETS),
    )


def start_train_locations(
    snapshots: DataFrame,
    raw_stops: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    feeds: Sequence[str] = FEEDS,
) -> StreamingQuery:
    """Maintain the underway trains from each feed's latest snapshot, enriched with stop names.

    The state holds one snapshot per feed. All rows for a feed are replaced together, which deletes
    trains that are no longer in the feed.
    """
    underway_trips = F.filter(
        project_trip_fields(*LOCATION_FIELDS, "underway"), lambda trip: trip.underway
    )
    latest_snapshots = (
        snapshots.filter(in_feeds(feeds) & all_not_null("last_generated"))
        .select(
            *FEED_KEY, "last_generated", "snapshot_id", underway_trips.alias("trips")
        )
        .groupBy(*FEED_KEY)
        .agg(
            F.max("last_generated").alias("last_generated"),
            F.max_by("trips", F.struct("last_generated", "snapshot_id")).alias("trips"),
        )
    )

    def upsert(changed_feeds: DataFrame) -> None:
        trains = with_stop_name(explode_trips(changed_feeds), raw_stops, "location")
        train_locations_table(warehouse).upsert(trains, FEED_KEY, groups=changed_feeds)

    return start_upserts(
        latest_snapshots, upsert, warehouse, "train_locations", continuous
    )
