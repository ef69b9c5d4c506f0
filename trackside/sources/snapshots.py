"""Decoded live snapshots: one nested row per feed and poll."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions.feeds import FEEDS, in_partition_calendar, in_feeds
from trackside.primitives.unions import union_all
from trackside.schemas import FEED_SNAPSHOTS


def scan_snapshots(
    spark: SparkSession,
    path: str,
    feeds: Sequence[str] = FEEDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the landed snapshots of ``feeds`` from Parquet, ORC or JSON-lines files.

    A malformed file fails the read. For JSON that may be malformed, see ``sources.messages``.
    """
    reader = (
        spark.read.format(file_format).schema(FEED_SNAPSHOTS).option("mode", "FAILFAST")
    )
    return reader.load(path).filter(in_feeds(feeds))


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Union separately landed feeds by column name, keeping duplicates."""
    return union_all(dfs)


def accepted_snapshots(
    snapshots_df: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the snapshots of ``feeds`` whose event time is within the partition calendar."""
    return snapshots_df.filter(in_feeds(feeds) & in_partition_calendar())


def rejected_snapshots(
    snapshots_df: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the snapshots of ``feeds`` that cannot be assigned to a window, with a ``reason``."""
    is_missing_time = F.col("last_generated").isNull()
    reason = F.when(is_missing_time, "no last_generated").otherwise(
        "last_generated before first window"
    )
    return snapshots_df.filter(
        in_feeds(feeds) & (is_missing_time | ~in_partition_calendar())
    ).withColumn("reason", reason)
