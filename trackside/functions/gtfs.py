"""Column expressions for GTFS timetable fields: times, trip IDs, service days and type codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column

# GTFS enum values: location_type for a station, and transfer_type for an impossible transfer.
STATION = 1
IMPOSSIBLE_TRANSFER = 3

# Captures the route from a timetable trip ID, e.g. 6 from W_000600_6..S03R.
ROUTE_PATTERN = r"_([^_.]+)[.]+[NS][^_]*$"

_GTFS_TIME_PATTERN = r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z"


def clock_seconds(clock: ColumnOrName) -> Column:
    """Parse ``[H]H:MM:SS`` into seconds since midnight of the service day, or null if malformed.

    Hours may exceed 23, so the result has at most 360,000 distinct values.
    """
    clock = as_column(clock)
    hours = F.substring_index(clock, ":", 1).try_cast("long")
    minutes = F.substring(clock, -5, 2).try_cast("long")
    seconds = F.substring(clock, -2, 2).try_cast("long")
    return F.when(
        clock.rlike(_GTFS_TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def format_gtfs_time(seconds: Column) -> Column:
    """Format whole seconds since midnight of the service day as ``HH:MM:SS``, with no hour limit."""
    minutes = F.floor(seconds / 60)
    return F.format_string(
        "%02d:%02d:%02d", F.floor(minutes / 60), minutes % 60, seconds % 60
    )


def trip_id_suffix(trip_id: ColumnOrName) -> Column:
    """Return the ID used by live feeds: the text after the first underscore, or null if none."""
    underscore_pos = F.instr(trip_id, "_")
    return F.when(underscore_pos > 0, F.substr(trip_id, underscore_pos + 1))


def route_from_trip_id(trip_id: ColumnOrName, pattern: str = ROUTE_PATTERN) -> Column:
    """Extract the first capture group of ``pattern`` from a trip ID, or null if there is no match."""
    return F.get(F.regexp_extract_all(trip_id, F.lit(pattern), 1), 0)


def service_of_date(day: ColumnOrName) -> Column:
    """Return the ``service_id`` for a date, based on its day of the week."""
    weekday = F.weekday(day)
    return (
        F.when(weekday == 5, "Saturday")
        .when(weekday == 6, "Sunday")
        .otherwise("Weekday")
    )


def is_station() -> Column:
    return F.col("location_type") == STATION


def is_possible_transfer() -> Column:
    return ~F.col("transfer_type").eqNullSafe(IMPOSSIBLE_TRANSFER)
