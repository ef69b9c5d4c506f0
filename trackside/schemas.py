"""Schemas of the input and raw tables.

Identifiers are strings, because leading zeros matter. Timestamps have no time zone. Timetable times
stay strings, because they can exceed 24:00.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


STOP_UPDATE = build_schema(stop_id=STRING, arrival=TIMESTAMP, departure=TIMESTAMP)

_TRIP_STATUS_SCHEMA = build_schema(
    trip_id=STRING,
    nyc_train_id=STRING,
    start_date=DATE,
    route_id=STRING,
    direction=STRING,
    location=STRING,
    location_status=STRING,
    headsign_text=STRING,
    departure_time=TIMESTAMP,
    underway=BOOLEAN,
    train_assigned=BOOLEAN,
    last_position_update=TIMESTAMP,
    current_stop_sequence_index=INT,
)

LISTED_TRIP = build_schema(
    _TRIP_STATUS_SCHEMA,
    has_delay_alert=BOOLEAN,
    stop_time_updates=ArrayType(STOP_UPDATE),
)

FEED_SNAPSHOTS = build_schema(
    snapshot_id=LONG,
    system_id=LONG,
    feed_id=STRING,
    last_generated=TIMESTAMP,
    fetched_at=TIMESTAMP,
    trips=ArrayType(LISTED_TRIP),
)

FEED_MESSAGES = build_schema(
    message_id=LONG, system_id=LONG, fetched_at=TIMESTAMP, body=STRING
)

RAW_TRIPS = build_schema(
    build_schema(updated_at=TIMESTAMP),
    _TRIP_STATUS_SCHEMA,
    num_stops_left=INT,
    has_delay_alert=BOOLEAN,
)

RAW_STOP_TIME_UPDATES = build_schema(
    build_schema(updated_at=TIMESTAMP, trip_id=STRING), STOP_UPDATE
)

ARCHIVE_VERSION = build_schema(archive_id=LONG, source_id=LONG, fetched_at=TIMESTAMP)

TIMETABLE_ARCHIVES = build_schema(ARCHIVE_VERSION, content=BINARY)

RAW_STOPS = build_schema(
    stop_id=STRING,
    stop_name=STRING,
    stop_lat=DOUBLE,
    stop_lon=DOUBLE,
    location_type=INT,
    parent_station=STRING,
)

RAW_STOP_TIMES = build_schema(
    trip_id=STRING,
    stop_id=STRING,
    arrival_time=STRING,
    departure_time=STRING,
    stop_sequence=INT,
)

TIMETABLE_TRIPS = build_schema(
    route_id=STRING,
    trip_id=STRING,
    service_id=STRING,
    trip_headsign=STRING,
    direction_id=INT,
    shape_id=STRING,
)

SHAPES = build_schema(
    shape_id=STRING, shape_pt_sequence=INT, shape_pt_lat=DOUBLE, shape_pt_lon=DOUBLE
)

TRANSFERS = build_schema(
    from_stop_id=STRING, to_stop_id=STRING, transfer_type=INT, min_transfer_time=INT
)

INPUT_TABLES = {
    "feed_snapshots": FEED_SNAPSHOTS,
    "feed_messages": FEED_MESSAGES,
    "timetable_archives": TIMETABLE_ARCHIVES,
    "raw_trips": RAW_TRIPS,
    "raw_stop_time_updates": RAW_STOP_TIME_UPDATES,
    "raw_stops": RAW_STOPS,
    "raw_stop_times": RAW_STOP_TIMES,
    "timetable_trips": TIMETABLE_TRIPS,
    "shapes": SHAPES,
    "transfers": TRANSFERS,
}

# The CSV members of a GTFS archive that this library supports.
GTFS_MEMBERS = {
    "stops.txt": RAW_STOPS,
    "stop_times.txt": RAW_STOP_TIMES,
    "trips.txt": TIMETABLE_TRIPS,
    "shapes.txt": SHAPES,
    "transfers.txt": TRANSFERS,
}

# Composite keys: feed ids are reused across rail systems, and trip ids across service days.
FEED_KEY = ("system_id", "feed_id")
RUN_KEY = ("trip_id", "start_date")


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the exact column names, order and types of ``schema``.

    Extra columns are dropped. Missing columns and values that cannot be cast become null.
    """
    input_columns = {name: F.col(name) for name in df.columns}
    cast_columns = [
        input_columns.get(field.name, F.lit(None)).try_cast(field.dataType)
        for field in schema
    ]
    return df.select(cast_columns).toDF(*schema.names)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``ValueError``, naming the table and columns, if ``df`` lacks any of ``columns``."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"table {table_name} lacks the columns {', '.join(missing)}")
