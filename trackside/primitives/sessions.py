"""Sessionization: group time intervals that overlap or are separated by a short gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import is_true
from trackside.functions.times import seconds_between


def with_session(
    intervals_df: DataFrame, keys: Sequence[str], gap_seconds: float
) -> DataFrame:
    """Add ``session``: the session start time for each ``first_seen`` to ``last_seen`` interval.

    A gap longer than ``gap_seconds`` starts a new session. Each group is sorted by a single task,
    so pre-aggregate its rows by time window first.
    """
    window_spec = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~is_true(
        seconds_between(max_previous_end, "first_seen") <= gap_seconds
    )
    marked_df = intervals_df.withColumn(
        "session", F.when(is_session_start, F.col("first_seen"))
    )
    return marked_df.withColumn("session", F.max("session").over(window_spec))
