"""Helpers for ``timestamp_ntz`` arithmetic and the five-minute windows that partition live tables.

Spark's formatting and truncation functions use the session time zone, which shifts timestamps that
fall in a daylight-saving gap. This module uses interval arithmetic instead, so results do not
depend on the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column

# Partitioning scheme of the live tables: window size, earliest window and partition key format.
WINDOW_SECONDS = 300
FIRST_WINDOW = datetime(2026, 1, 1)
WINDOW_KEY_FORMAT = "%Y-%m-%d-%H:%M"

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS
TWO_POLLS_SECONDS = 2 * WINDOW_SECONDS
WINDOWS_PER_HOUR = HOUR_SECONDS // WINDOW_SECONDS
WINDOWS_PER_DAY = DAY_SECONDS // WINDOW_SECONDS

EPOCH = datetime(1970, 1, 1)


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a double."""
    return _exact_seconds_between(start, end).cast("double")


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp. A date is treated as midnight."""
    return as_column(time).cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    return F.floor(_exact_seconds_between(timestamp_lit(EPOCH), time)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    return add_seconds(timestamp_lit(EPOCH), seconds)


def epoch_micros(time: ColumnOrName) -> Column:
    return (_exact_seconds_between(timestamp_lit(EPOCH), time) * 1_000_000).cast("long")


def from_epoch_micros(micros: ColumnOrName) -> Column:
    return timestamp_lit(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * as_column(micros)


def descending_time_key(time: ColumnOrName) -> Column:
    """Return a descending sort key. As a struct's first field, it makes ``min`` pick the latest row."""
    return timestamp_lit(EPOCH) - as_column(time)


def window_index(time: ColumnOrName, width_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the sequential index of the half-open tumbling window containing ``time``."""
    return F.floor(epoch_seconds(time) / width_seconds)


def window_start_from_index(
    index: ColumnOrName, width_seconds: int = WINDOW_SECONDS
) -> Column:
    """Return the start time of the window with the given index."""
    return from_epoch_seconds(as_column(index) * width_seconds)


def window_start(time: ColumnOrName, width_seconds: int = WINDOW_SECONDS) -> Column:
    """Return the start time of the half-open tumbling window containing ``time``."""
    return window_start_from_index(window_index(time, width_seconds), width_seconds)


def window_key(time: ColumnOrName, width_seconds: int = WINDOW_SECONDS) -> Column:
    """The name of the window that holds ``time``, such as ``2026-01-01-00:05``."""
    start_minute = F.substring(window_start(time, width_seconds).cast("string"), 1, 16)
    return F.replace(start_minute, F.lit(" "), F.lit("-"))


def parse_window_key(key: str) -> datetime:
    """Parse a window key into its start time. Raises ``ValueError`` if it is not a valid window."""
    try:
        start = datetime.strptime(key, WINDOW_KEY_FORMAT)
    except ValueError:
        start = None
    if start is None or start.strftime(WINDOW_KEY_FORMAT) != key:
        raise ValueError(f"window key {key!r} is not written like 2026-01-01-00:05")
    if start < FIRST_WINDOW:
        raise ValueError(
            f"window key {key!r} is before {FIRST_WINDOW:{WINDOW_KEY_FORMAT}}"
        )
    if (start - FIRST_WINDOW).total_seconds() % WINDOW_SECONDS:
        raise ValueError(f"window key {key!r} is not the start of a five-minute window")
    return start


def window_keys(start: datetime, end: datetime) -> list[str]:
    """List the window keys in ``[start, end)``. ``start`` must be on a window boundary."""
    offsets = range(0, int((end - start).total_seconds()), WINDOW_SECONDS)
    return [
        (start + timedelta(seconds=offset)).strftime(WINDOW_KEY_FORMAT)
        for offset in offsets
    ]


def _exact_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")
