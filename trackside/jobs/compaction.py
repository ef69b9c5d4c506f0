"""Compact the small files left by frequent writes to a table partitioned by five-minute window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.times import WINDOWS_PER_DAY
from trackside.sinks.tables import FILE_SLOT, Table
from trackside.workspace import materialize

TARGET_FILE_BYTES = 256 * 1024 * 1024


def get_window_file_stats(table: Table) -> DataFrame:
    """Return ``n_files`` and ``n_bytes`` for each window partition."""
    aggregates = F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    return table.files().groupBy("window_key").agg(*aggregates)


def compact_windows(
    table: Table,
    target_file_bytes: int = TARGET_FILE_BYTES,
    windows_per_step: int = 7 * WINDOWS_PER_DAY,
) -> DataFrame:
    """Compact each closed window that has more files than its size requires. Rows are unchanged.

    The latest non-empty window is skipped because it may still be receiving rows. Each batch is
    staged before it is committed; a restart completes that batch and skips compacted windows.

    Returns one row per window with ``window_key``, ``closed`` and ``files_before``.
    """
    table.recover()
    non_empty_windows = (
        key for key in reversed(table.partitions()) if not table.read([key]).isEmpty()
    )
    open_window = next(non_empty_windows, None)
    file_stats = materialize(get_window_file_stats(table), "window-files").withColumns(
        {
            "closed": F.col("window_key") < F.lit(open_window),
            "n_wanted": F.ceil(F.col("n_bytes") / target_file_bytes),
        }
    )
    fragmented = file_stats.filter("closed AND n_files > n_wanted").select(
        "window_key", "n_wanted"
    )
    to_compact = sorted(row.window_key for row in fragmented.collect())

    for offset in range(0, len(to_compact), windows_per_step):
        windows = to_compact[offset : offset + windows_per_step]
        # Hash each input file to an output file, so a hot partition is written by multiple tasks.
        # The broadcast side is small: at most one row per five-minute window.
        batch_df = (
            table.read(windows)
            .withColumn("old_file", F.xxhash64("_metadata.file_name"))
            .join(F.broadcast(fragmented), "window_key")
            .select(
                *table.schema.names, F.pmod("old_file", "n_wanted").alias(FILE_SLOT)
            )
        )
        table.rewrite_partitions(batch_df, windows)
    return file_stats.select(
        "window_key", "closed", F.col("n_files").alias("files_before")
    )


def build_compaction_report(trips_table: Table, before: DataFrame) -> DataFrame:
    """Report per-window totals for a compacted trips table, with file counts before and after."""
    after = (
        trips_table.read()
        .select("window_key", "num_stops_left", "_metadata.file_name")
        .groupBy("window_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("num_stops_left").alias("total_stops_left"),
            F.count_distinct("file_name").alias("files_after"),
        )
    )
    return after.join(before, "window_key", "left").select(
        "window_key",
        "closed",
        "n_rows",
        "total_stops_left",
        "files_before",
        "files_after",
    )
