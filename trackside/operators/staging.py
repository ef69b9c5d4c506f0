"""The four staging models: cleaned views of the raw tables that analysts query by name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.gtfs import ROUTE_PATTERN, is_station, route_from_trip_id
from trackside.operators.stops import with_stop_columns
from trackside.primitives.joins import skew_safe_join
from trackside.schemas import RAW_STOP_TIME_UPDATES, RAW_TRIPS, require_columns

_STAGED_TRIP_COLUMNS = [
    name for name in RAW_TRIPS.names if name not in ("nyc_train_id", "headsign_text")
]

# Columns that the staging models require from each raw table.
REQUIRED_COLUMNS = {
    "raw_trips": _STAGED_TRIP_COLUMNS,
    "raw_stop_time_updates": RAW_STOP_TIME_UPDATES.names,
    "raw_stops": ["stop_id", "stop_name", "location_type"],
    "raw_stop_times": ["trip_id", "stop_id"],
}


def underway_trips(raw_trips: DataFrame) -> DataFrame:
    """Filter to underway trips and drop the ``nyc_train_id`` and ``headsign_text`` columns."""
    return raw_trips.filter("underway").select(*_STAGED_TRIP_COLUMNS)


def stations(raw_stops: DataFrame) -> DataFrame:
    """Return the id and name of each station, excluding platforms, entrances and boarding areas."""
    return raw_stops.filter(is_station()).select("stop_id", "stop_name")


def named_stop_updates(
    updates: DataFrame, raw_stops: DataFrame, location_type: int | None = None
) -> DataFrame:
    """Enrich each prediction with its stop name and type, both null if the stop is unknown.

    If ``location_type`` is given, keep only predictions for known stops of that type. Stops with
    a null type are treated as type 0.
    """
    if location_type is not None:
        matching_stops = raw_stops.filter(
            F.coalesce("location_type", F.lit(0)) == location_type
        )
        updates = skew_safe_join(updates, matching_stops, "stop_id", "left_semi")
    return with_stop_columns(
        updates.select(*RAW_STOP_TIME_UPDATES.names),
        raw_stops,
        "stop_id",
        stop_name="stop_name",
        location_type="location_type",
    )


def route_stops(raw_stop_times: DataFrame, pattern: str = ROUTE_PATTERN) -> DataFrame:
    """Return distinct stops per route, using ``pattern`` to extract the route from the trip id."""
    route_id = route_from_trip_id("trip_id", pattern).alias("route_id")
    return (
        raw_stop_times.select(route_id, "stop_id").dropna(subset="route_id").distinct()
    )


def staging_views(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Create or replace a temporary view for each raw table and model, and return the models.

    Raises ``ValueError`` before changing any view if a required table or column is missing.
    """
    for name, columns in REQUIRED_COLUMNS.items():
        if name not in raw_tables:
            raise ValueError(f"raw table {name} is missing")
        require_columns(raw_tables[name], columns, name)
    models = {
        "stg_trips": underway_trips(raw_tables["raw_trips"]),
        "stg_stops": stations(raw_tables["raw_stops"]),
        "stg_stop_time_updates": named_stop_updates(
            raw_tables["raw_stop_time_updates"], raw_tables["raw_stops"]
        ),
        "stg_route_stops": route_stops(raw_tables["raw_stop_times"]),
    }
    for name, df in {**raw_tables, **models}.items():
        df.createOrReplaceTempView(name)
    return models
