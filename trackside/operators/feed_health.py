"""Realtime feed health: outages, freshness, schema drift and changes between snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from trackside.functions import all_not_null
from trackside.functions.feeds import FEEDS, in_partition_calendar, project_trip_fields
from trackside.functions.times import (
    HOUR_SECONDS,
    TWO_POLLS_SECONDS,
    seconds_between,
    window_index,
)
from trackside.primitives.ordered import (
    Ordering,
    order_by_number,
    comparison_sides,
    agg_preceding,
    with_previous,
    with_running,
)
from trackside.schemas import FEED_KEY, LISTED_TRIP, STRING
from trackside.sources.messages import parse_messages
from trackside.sources.snapshots import accepted_snapshots
from trackside.workspace import materialize


def feed_outages(
    snapshots: DataFrame,
    gap_seconds: float = TWO_POLLS_SECONDS,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Return gaps longer than ``gap_seconds`` between a feed's consecutive snapshot timestamps."""
    time_ordering = Ordering(
        FEED_KEY, ["gap_end"], window_index("gap_end", HOUR_SECONDS)
    )
    return (
        accepted_snapshots(snapshots, feeds)
        .select(*FEED_KEY, F.col("last_generated").alias("gap_end"))
        .distinct()
        .transform(with_previous, time_ordering)
        .select(*FEED_KEY, F.col("previous.gap_end").alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > gap_seconds)
    )


def feed_freshness(snapshots: DataFrame) -> DataFrame:
    """Report ingestion lag and missing, duplicate and out-of-order timestamps per feed.

    All feeds are included, whether or not they are in ``FEEDS``. A snapshot is out of order if one
    ingested earlier has a later timestamp. Lag is the time from generation to fetch. Snapshots with
    no timestamp in the partition calendar count only towards ``n_snapshots`` and ``n_untimed``.
    """
    generated_at = F.when(in_partition_calendar(), F.col("last_generated"))
    lag = seconds_between(generated_at, "fetched_at")
    feed = F.struct(*FEED_KEY).alias("feed")
    ingestion_ordering = order_by_number(["feed"], "snapshot_id")
    return (
        snapshots.select(
            feed, "snapshot_id", generated_at.alias("generated"), lag.alias("lag")
        )
        .transform(
            with_running,
            ingestion_ordering,
            newest_before=agg_preceding(F.max, "generated"),
        )
        .groupBy("feed.system_id", "feed.feed_id")
        .agg(
            F.count("*").alias("n_snapshots"),
            F.count_if(F.isnull("generated")).alias("n_untimed"),
            (F.count("generated") - F.count_distinct("generated")).alias("n_repeats"),
            F.count_if(F.col("generated") < F.col("newest_before")).alias(
                "n_out_of_order"
            ),
            F.avg("lag").alias("mean_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def feed_schema_drift(messages: DataFrame) -> DataFrame:
    """Count how often each JSON trip field is present, null, a string or absent, per system.

    ``declared`` is true for fields in the ingestion schema and false for those a publisher added.
    """
    # Append a null sentinel entry to each trip so that one pass counts both fields and trips.
    entries = F.array_append(F.map_entries("fields"), F.lit(None))
    field_counts = materialize(
        parse_messages(messages, trip_type=MapType(STRING, VariantType()))
        .select("system_id", F.explode("trips").alias("fields"))
        .select("system_id", F.inline(entries).alias("field", "value"))
        .groupBy("system_id", "field")
        .agg(
            F.count("*").alias("n_present"),
            F.count_if(F.is_variant_null("value")).alias("n_null"),
            F.count_if(F.schema_of_variant("value") == "STRING").alias("n_strings"),
        ),
        "field-counts",
    )
    trip_counts = field_counts.filter(F.isnull("field")).select(
        "system_id", F.col("n_present").alias("total")
    )
    return (
        field_counts.filter(all_not_null("field"))
        .join(trip_counts, "system_id")
        .select(
            "system_id",
            "field",
            F.col("field").isin(LISTED_TRIP.names).alias("declared"),
            "n_present",
            "n_null",
            "n_strings",
            (F.col("total") - F.col("n_present")).alias("n_absent"),
        )
    )


def snapshot_changes(snapshots: DataFrame, feeds: Sequence[str] = FEEDS) -> DataFrame:
    """Return the trips that appeared, moved or disappeared between a feed's consecutive snapshots.

    Snapshots with the same timestamp are deduplicated to the last one ingested. If a snapshot lists
    a trip more than once, the minimum location is used.
    """
    accepted = accepted_snapshots(snapshots, feeds)
    time_ordering = Ordering(
        FEED_KEY,
        ["last_generated", "snapshot_id"],
        window_index("last_generated", HOUR_SECONDS),
    )
    diff_sides = (
        accepted.groupBy(*FEED_KEY, "last_generated")
        .agg(F.max("snapshot_id").alias("snapshot_id"))
        .transform(comparison_sides, time_ordering, "snapshot_id")
    )
    snapshot_trips = accepted.select(
        "snapshot_id", project_trip_fields("trip_id", "location").alias("trips")
    )

    is_new = F.col("is_new")
    old_location = F.min(F.when(~is_new, F.col("location")))
    new_location = F.min(F.when(is_new, F.col("location")))
    change_type = (
        F.when(F.bool_and(is_new), "appeared")
        .when(F.bool_and(~is_new), "disappeared")
        .when(~old_location.eqNullSafe(new_location), "moved")
    )
    return (
        snapshot_trips.join(diff_sides, "snapshot_id")
        .select(
            *FEED_KEY,
            F.col("new.last_generated").alias("updated_at"),
            F.col("old.last_generated").alias("previous_updated_at"),
            is_new,
            F.inline("trips"),
        )
        .filter(all_not_null("trip_id"))
        .groupBy(*FEED_KEY, "updated_at", "trip_id", "previous_updated_at")
        .agg(
            change_type.alias("change"),
            old_location.alias("old_location"),
            new_location.alias("new_location"),
        )
        .filter(all_not_null("change"))
    )
