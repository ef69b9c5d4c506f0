"""Export as-run (observed) timetables as GTFS archives, one per rail system and service day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.gtfs import format_gtfs_time
from trackside.functions.times import HOUR_SECONDS, seconds_between, window_index
from trackside.operators.flatten import explode_trips
from trackside.operators.stops import with_stop_columns
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import (
    Ordering,
    agg_preceding,
    agg_following,
    with_running,
)
from trackside.schemas import DATE, LONG, RUN_KEY, STRING, build_schema
from trackside.sinks.tables import Table
from trackside.sinks.warehouse import Warehouse
from trackside.sinks.zip_files import write_zip_files
from trackside.sources.archive_folder import scan_zip_files
from trackside.sources.archives import archive_table
from trackside.workspace import materialize

EXPORT_FOLDER = "as_run_timetables"

_SYSTEM_RUN_KEY = ["system_id", *RUN_KEY]
_EXPORT_DROPS_SCHEMA = build_schema(
    system_id=LONG, trip_id=STRING, start_date=DATE, stop_id=STRING, reason=STRING
)
_STOP_TIME_COLUMNS = [
    "trip_id",
    "stop_sequence",
    "stop_id",
    "arrival_time",
    "departure_time",
]
_FILE_NAME_PATTERN = r"/(-?[0-9]+)_([0-9-]+)\.zip\z"


def export_drops_table(warehouse: Warehouse) -> Table:
    """Return the table of calls and runs (null ``stop_id``) the last export dropped, with reasons."""
    return warehouse.table("as_run_drops", _EXPORT_DROPS_SCHEMA)


def export_as_run(
    snapshots: DataFrame, raw_stops: DataFrame, warehouse: Warehouse
) -> None:
    """Write or overwrite ``<system_id>_<start_date>.zip`` for each service day in the snapshots.

    Each stop call uses the latest times reported for that run and stop while the train was underway.
    Calls are sorted by arrival, and departures are clamped so that times never decrease.
    """
    validated_calls = materialize(_validate_calls(snapshots, raw_stops), "as-run-calls")
    runs = validated_calls.groupBy(_SYSTEM_RUN_KEY).agg(
        F.min("route_id").alias("route_id"),
        (F.count_if(F.isnull("reason")) > 1).alias("exported"),
    )
    short_runs = runs.filter(~F.col("exported")).withColumn(
        "reason", F.lit("fewer than two calls")
    )
    dropped_calls = validated_calls.filter(all_not_null("reason", "stop_id"))
    drops = dropped_calls.unionByName(short_runs, allowMissingColumns=True)
    export_drops_table(warehouse).replace(drops)

    service_date = F.col("start_date").cast("string")
    runs = runs.filter("exported").withColumns(
        {
            "file_name": F.format_string("%d_%s.zip", "system_id", service_date),
            "service_id": F.replace(service_date, F.lit("-"), F.lit("")),
        }
    )
    valid_calls = validated_calls.filter(F.isnull("reason")).drop("route_id")
    calls = skew_safe_join(valid_calls, runs, _SYSTEM_RUN_KEY)
    stop_columns = {name: name for name in ("stop_name", "stop_lat", "stop_lon")}
    stops = calls.select("file_name", "stop_id").distinct()
    calendar_dates = runs.selectExpr(
        "file_name", "service_id", "service_id AS date", "1 AS exception_type"
    )
    members = {
        "stop_times.txt": _build_stop_times(calls).select(
            "file_name", *_STOP_TIME_COLUMNS
        ),
        "trips.txt": runs.select("file_name", "route_id", "service_id", "trip_id"),
        "stops.txt": with_stop_columns(stops, raw_stops, "stop_id", **stop_columns),
        "calendar_dates.txt": calendar_dates.distinct(),
    }
    write_zip_files(members, warehouse.path(EXPORT_FOLDER))


def read_exported_stop_times(warehouse: Warehouse) -> DataFrame:
    """Read all exported stop times, with ``system_id`` and ``start_date`` parsed from the file name."""
    try:
        files = scan_zip_files(warehouse.spark, warehouse.path(EXPORT_FOLDER))
    except FileNotFoundError:
        files = warehouse.spark.createDataFrame([], "path string, content binary")
    archives = files.select(
        F.xxhash64("path").alias("archive_id"),
        F.regexp_extract("path", _FILE_NAME_PATTERN, 1)
        .try_cast("long")
        .alias("system_id"),
        F.regexp_extract("path", _FILE_NAME_PATTERN, 2)
        .try_cast("date")
        .alias("start_date"),
        "content",
    )
    stop_times = archive_table(archives, "stop_times.txt").join(
        archives.drop("content"), "archive_id"
    )
    return stop_times.select("system_id", "start_date", *_STOP_TIME_COLUMNS)


def _validate_calls(snapshots: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Return the latest times per underway run and stop, with a rejection ``reason`` if invalid."""

    def empty_to_null(name: str) -> Column:
        return F.nullif(name, F.lit("")).alias(name)

    arrival = F.coalesce("arrival", "departure")
    departure = F.coalesce("departure", "arrival")
    times = F.struct(
        "updated_at", arrival.alias("arrival"), departure.alias("departure")
    )
    reason = (
        F.when(F.isnull("known_stop"), "unknown stop")
        .when(F.isnull("last"), "no arrival or departure")
        .when(F.col("last.arrival") < _service_day_start(), "before the service day")
    )
    return (
        explode_trips(snapshots, *RUN_KEY, "route_id", "underway", "stop_time_updates")
        .filter(
            F.col("underway")
            & all_not_null("updated_at", *_SYSTEM_RUN_KEY)
            & (F.col("trip_id") != "")
        )
        .select(
            *_SYSTEM_RUN_KEY,
            empty_to_null("route_id"),
            "updated_at",
            F.inline_outer("stop_time_updates")
        )
        .groupBy(*_SYSTEM_RUN_KEY, empty_to_null("stop_id"))
        .agg(
            F.min("route_id").alias("route_id"),
            F.max(F.when(arrival.isNotNull(), times)).alias("last"),
        )
        .transform(with_stop_columns, raw_stops, "stop_id", known_stop="stop_id")
        .withColumn("reason", reason)
        .select(
            *_SYSTEM_RUN_KEY,
            "route_id",
            "stop_id",
            "last.arrival",
            "last.departure",
            "reason"
        )
    )


def _build_stop_times(calls: DataFrame) -> DataFrame:
    def to_gtfs_time(timestamp: Column | str) -> Column:
        return format_gtfs_time(
            F.floor(seconds_between(_service_day_start(), timestamp))
        )

    arrival_order = Ordering(
        _SYSTEM_RUN_KEY, ["arrival", "stop_id"], window_index("arrival", HOUR_SECONDS)
    )
    running_aggs = {
        "n_before": agg_preceding(F.sum, F.lit(1)),
        "next_arrival": agg_following(F.min, "arrival"),
    }
    return with_running(calls, arrival_order, **running_aggs).withColumns(
        {
            "stop_sequence": F.coalesce("n_before", F.lit(0)) + 1,
            "arrival_time": to_gtfs_time("arrival"),
            "departure_time": to_gtfs_time(
                F.least(F.greatest("departure", "arrival"), "next_arrival")
            ),
        }
    )


def _service_day_start() -> Column:
    return F.col("start_date").cast("timestamp_ntz")
