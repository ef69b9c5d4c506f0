"""Backfill missing windows in the live tables from landed snapshots.

A partially written window no longer appears to be missing, so a progress log records each window
before it is written and again once both tables have been updated.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.feeds import FEEDS, trip_count
from trackside.functions.times import (
    WINDOW_SECONDS,
    WINDOWS_PER_DAY,
    parse_window_key,
    add_seconds,
    timestamp_lit,
    window_key,
)
from trackside.jobs.live_ingest import overwrite_windows
from trackside.primitives.unions import union_tagged
from trackside.schemas import BOOLEAN, INT, STRING, build_schema
from trackside.sinks.tables import Table
from trackside.sinks.warehouse import LIVE_TABLES, Warehouse
from trackside.sources.snapshots import accepted_snapshots


def backfill_log(warehouse: Warehouse) -> Table:
    """Return the progress log, with a start row and a completion row per window and attempt."""
    return warehouse.table(
        "backfill_log", build_schema(window_key=STRING, attempt=INT, complete=BOOLEAN)
    )


def backfill(
    snapshots: DataFrame,
    warehouse: Warehouse,
    windows_per_step: int = WINDOWS_PER_DAY,
    feeds: Sequence[str] = FEEDS,
) -> list[str]:
    """Backfill windows that are missing from both tables or partially written; return their keys.

    Progress is checkpointed after every ``windows_per_step`` windows.
    """
    non_empty_snapshots = accepted_snapshots(snapshots, feeds).filter(trip_count() > 0)
    log_table = backfill_log(warehouse)
    latest_entries = (
        log_table.read()
        .groupBy("window_key")
        .agg(F.max(F.struct("attempt", "complete")).alias("last"))
        .select("window_key", "last.*")
        .collect()
    )
    attempt = 1 + max((entry.attempt for entry in latest_entries), default=0)
    incomplete_windows = {
        entry.window_key for entry in latest_entries if not entry.complete
    }
    pending_windows = sorted(
        incomplete_windows | _find_missing_windows(non_empty_snapshots, warehouse)
    )

    def log_progress(windows: list[str], complete: bool) -> None:
        entries = warehouse.spark.createDataFrame(pa.table({"window_key": windows}))
        progress = {"attempt": F.lit(attempt), "complete": F.lit(complete)}
        log_table.append(entries.withColumns(progress).hint("rebalance"))

    for offset in range(0, len(pending_windows), windows_per_step):
        windows = pending_windows[offset : offset + windows_per_step]
        log_progress(windows, complete=False)
        overwrite_windows(
            _filter_to_windows(non_empty_snapshots, windows), warehouse, windows
        )
        log_progress(windows, complete=True)
    return pending_windows


def build_window_report(warehouse: Warehouse) -> DataFrame:
    """Report each non-empty window's row count in both tables, and whether it was backfilled."""
    keys_by_origin = {
        name: warehouse.live_table(name).read().select("window_key")
        for name in LIVE_TABLES
    }
    keys_by_origin["log"] = backfill_log(warehouse).read().select("window_key")
    origin = F.col("origin")
    return (
        union_tagged(keys_by_origin, "origin")
        .groupBy("window_key")
        .agg(
            F.bool_or(origin == "log").alias("backfilled"),
            F.count_if(origin == "raw_trips").alias("n_trip_rows"),
            F.count_if(origin == "raw_stop_time_updates").alias("n_update_rows"),
        )
        .filter("n_trip_rows + n_update_rows > 0")
    )


def _find_missing_windows(snapshots: DataFrame, warehouse: Warehouse) -> set[str]:
    """Return the windows in ``snapshots`` that have no stored rows. No other partitions are read."""
    tables = [warehouse.live_table(name) for name in LIVE_TABLES]
    missing = set(
        tables[0].partitions_of(snapshots.selectExpr("last_generated AS updated_at"))
    )
    for table in tables:
        table.recover()
        missing -= {
            key
            for (key,) in table.read(missing).select("window_key").distinct().collect()
        }
    return missing


def _filter_to_windows(snapshots: DataFrame, windows: list[str]) -> DataFrame:
    """Filter snapshots to ``windows``, which must be sorted. The range predicate enables file skipping."""
    first_start, last_start = (
        timestamp_lit(parse_window_key(key)) for key in (windows[0], windows[-1])
    )
    in_range = F.col("last_generated").between(
        first_start, add_seconds(last_start, WINDOW_SECONDS)
    )
    return snapshots.filter(in_range & window_key("last_generated").isin(windows))
