"""Flatten landed snapshots into the two live tables, partitioned by five-minute window.

Snapshots are assigned to windows by event time, and each window is fully overwritten in both tables.
Reruns are therefore idempotent, and repair a partial write that updated only one table.
"""

from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.feeds import FEEDS
from trackside.functions.times import (
    WINDOW_SECONDS,
    parse_window_key,
    timestamp_lit,
    window_keys,
)
from trackside.operators.flatten import build_realtime_tables
from trackside.schemas import FEED_KEY, conform_schema
from trackside.sinks.warehouse import LIVE_TABLES, Warehouse
from trackside.sources.snapshots import accepted_snapshots, rejected_snapshots


def ingest_live(
    snapshots: DataFrame, warehouse: Warehouse, feeds: Sequence[str] = FEEDS
) -> None:
    """Overwrite every window covered by the accepted snapshots, and quarantine the rejected ones."""
    warehouse.quarantine("rejected_snapshots", rejected_snapshots(snapshots, feeds))
    accepted = accepted_snapshots(snapshots, feeds)
    event_times = accepted.select(F.col("last_generated").alias("updated_at"))
    overwrite_windows(
        accepted,
        warehouse,
        warehouse.live_table("raw_trips").partitions_of(event_times),
    )


def rerun_windows(
    snapshots: DataFrame,
    warehouse: Warehouse,
    start_key: str,
    end_key: str | None = None,
    feeds: Sequence[str] = FEEDS,
) -> None:
    """Overwrite the window ``start_key``, or the range ``[start_key, end_key)`` if an end is given.

    Requested windows with no snapshots are cleared. An invalid key raises ``ValueError`` immediately.
    """
    start = parse_window_key(start_key)
    next_start = start + timedelta(seconds=WINDOW_SECONDS)
    end = next_start if end_key is None else parse_window_key(end_key)
    if end <= start:
        raise ValueError(f"window range from {start_key} to {end_key} is empty")
    event_time = F.col("last_generated")
    in_range = snapshots.filter(
        (event_time >= timestamp_lit(start)) & (event_time < timestamp_lit(end))
    )
    overwrite_windows(
        accepted_snapshots(in_range, feeds), warehouse, window_keys(start, end)
    )


def overwrite_windows(
    snapshots: DataFrame, warehouse: Warehouse, windows: Collection[str]
) -> None:
    """Overwrite ``windows`` in both live tables. All ``snapshots`` must fall within those windows."""
    for name, df in build_realtime_tables(snapshots, keep=FEED_KEY).items():
        warehouse.live_table(name).replace_partitions(df, windows)


def import_history(
    raw_trips: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite both live tables with data that is already flattened."""
    for name, df in zip(LIVE_TABLES, (raw_trips, updates)):
        table = warehouse.live_table(name)
        table.replace(conform_schema(df, table.schema))
