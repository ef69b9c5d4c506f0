"""Column expressions for live feed snapshots and their nested trip and stop prediction arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName
from trackside.functions.times import FIRST_WINDOW, timestamp_lit

# IDs of the live feeds published by each rail system.
FEEDS = ("1", "A", "B", "G", "J", "L", "N", "SIR")


def in_feeds(feeds: Sequence[str] = FEEDS) -> Column:
    return F.col("feed_id").isin(*feeds)


def in_partition_calendar() -> Column:
    """Check whether ``last_generated`` falls within the partition calendar; null if it is null."""
    return F.col("last_generated") >= timestamp_lit(FIRST_WINDOW)


def stops_left(updates: ColumnOrName) -> Column:
    """Return the size of a trip's prediction array, treating null as empty."""
    return F.coalesce(F.array_size(updates), F.lit(0))


def endpoint_updates(updates: ColumnOrName) -> Column:
    """Return the first and last predictions by position. Arrays of up to two are unchanged."""
    endpoints = F.array(
        F.try_element_at(updates, F.lit(1)), F.try_element_at(updates, F.lit(-1))
    )
    return F.when(stops_left(updates) > 2, endpoints).otherwise(
        F.coalesce(updates, F.array())
    )


def project_trip_fields(*field_names: str) -> Column:
    """Project a snapshot's ``trips`` array to the given fields.

    Spark does not apply nested column pruning when multiple fields are read through an ``explode``.
    Zipping them first lets the Parquet scan skip the rest, especially the large prediction arrays.
    """
    return F.arrays_zip(*(F.col(f"trips.{name}").alias(name) for name in field_names))


def trip_count() -> Column:
    """Return the size of a snapshot's ``trips`` array, reading only its smallest field."""
    return F.coalesce(F.array_size("trips.underway"), F.lit(0))
