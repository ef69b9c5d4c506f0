"""Maintain an SCD Type 2 history of stop names and coordinates from timetable editions.

The parsed stops of every edition are stored in a separate append-only table, so a late-arriving
edition can split an existing validity interval without re-extracting old archives. Both tables are
bucketed by source, and a merge reads only the buckets of the affected sources.
"""

from pyspark.sql import DataFrame

from trackside.jobs.timetable_load import report_archives
from trackside.operators.editions import stop_history, usable_editions
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import get_latest_rows
from trackside.schemas import (
    DOUBLE,
    ARCHIVE_VERSION,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackside.sinks.loads import WriteOnceTable
from trackside.sinks.tables import Table, partition_by_bucket
from trackside.sinks.warehouse import Warehouse
from trackside.sources.archives import gtfs_members, unpack
from trackside.workspace import cached, materialize

_SOURCE_BUCKETS = 16

_STOP_DETAILS_SCHEMA = build_schema(stop_name=STRING, stop_lat=DOUBLE, stop_lon=DOUBLE)
_STOP_LISTING_SCHEMA = build_schema(
    ARCHIVE_VERSION, build_schema(stop_id=STRING), _STOP_DETAILS_SCHEMA
)
STOP_HISTORY_SCHEMA = build_schema(
    build_schema(source_id=LONG, stop_id=STRING, archive_id=LONG),
    _STOP_DETAILS_SCHEMA,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def stop_history_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "stop_history",
        STOP_HISTORY_SCHEMA,
        partition_by_bucket("source_id", _SOURCE_BUCKETS),
    )


def merge_editions(archives: DataFrame, warehouse: Warehouse) -> None:
    """Merge archives into the history, in any order. Unreadable archives are reported and skipped."""
    history_table = stop_history_table(warehouse)
    listing_table = warehouse.table(
        "stop_listings", _STOP_LISTING_SCHEMA, history_table.partitioning
    )
    listing_store = WriteOnceTable(listing_table, "archive_id")

    unpacked = unpack(archives, gtfs_members("stops.txt"))
    with cached(unpacked.rows), cached(usable_editions(archives, unpacked)) as editions:
        report_archives(unpacked.rejected(), archives, warehouse)
        stops = get_latest_rows(
            unpacked.table("stops.txt"), ["archive_id", "stop_id"], "row_index"
        )
        new_editions = materialize(listing_store.unseen(editions), "new-editions")
        # The left join keeps a row for an edition with no stops, which closes all open intervals.
        listing_store.add(new_editions.join(stops, "archive_id", "left"), new_editions)

        sources = editions.select("source_id").distinct()
        stored_listings = listing_store.rows(history_table.partitions_of(sources))
        affected_listings = skew_safe_join(
            stored_listings, sources, "source_id", "left_semi"
        )
        history_table.upsert(stop_history(affected_listings), ["source_id"], sources)
