"""Estimate map coordinates for trains, as feeds only report their current or next stop.

The timetable provides the previous stop and the scheduled duration of the leg. The time remaining
until the predicted arrival gives the fraction of the leg completed, which is then interpolated
along the trip's shape.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.feeds import FEEDS
from trackside.functions.geo import (
    great_circle_metres,
    grid_cell,
    grid_cells_within,
    is_valid_coordinate,
)
from trackside.functions.gtfs import service_of_date
from trackside.functions.times import seconds_between
from trackside.operators.current import LOCATION_FIELDS, current_trips
from trackside.operators.geometry import (
    SHAPE_POINT_COLUMNS,
    STOP_POINT_COLUMNS,
    measure_track_distances,
)
from trackside.operators.punctuality import map_live_to_planned_trips
from trackside.operators.stops import with_stop_columns, with_stop_name
from trackside.operators.timetable import legs
from trackside.primitives.joins import skew_safe_join
from trackside.schemas import FEED_KEY
from trackside.workspace import materialize

# Bucket size for the range join, so each train is only compared with nearby track segments.
_TRACK_BUCKET_METRES = 500


def train_map_positions(
    snapshots: DataFrame,
    raw_stops: DataFrame,
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    shapes: DataFrame,
    snap_metres: float = 100.0,
    feeds: Sequence[str] = FEEDS,
) -> DataFrame:
    """Return each ``train_locations`` row with ``lat``, ``lon`` and the estimation ``method``.

    * ``at_stop``: the train is at its stop, or is overdue there.
    * ``on_shape``: interpolated by ``progress`` along the track from ``previous_stop_id``.
    * ``straight_line``: interpolated directly between the stops, when either is more than
      ``snap_metres`` from the shape.
    * ``next_stop``: the coordinates of the next stop, when the previous stop is unknown.
    * ``unknown``: no coordinates, because the train's stop has none.
    """
    trains = materialize(
        _compute_leg_progress(snapshots, raw_stop_times, timetable_trips, feeds),
        "trains",
    )
    track = materialize(
        measure_track_distances(_filter_by_ids(shapes, trains.select("shape_id"))),
        "track",
    )
    valid_stops = raw_stops.filter(is_valid_coordinate(*STOP_POINT_COLUMNS))
    snapped_stops = _snap_stops_to_track(trains, track, valid_stops, snap_metres)

    from_keys = ["shape_id", "previous_stop_id"]
    to_keys = ["shape_id", "location"]
    enriched_trains = (
        skew_safe_join(
            trains, snapped_stops.toDF(*from_keys, "from_metres"), from_keys, "left"
        )
        .transform(
            skew_safe_join, snapped_stops.toDF(*to_keys, "to_metres"), to_keys, "left"
        )
        .withColumn(
            "metres", _interpolate("from_metres", "to_metres", F.col("progress"))
        )
        .transform(_with_track_position, track)
        .transform(
            with_stop_columns,
            valid_stops,
            "location",
            to_lat="stop_lat",
            to_lon="stop_lon",
        )
        .transform(
            with_stop_columns,
            valid_stops,
            "previous_stop_id",
            from_lat="stop_lat",
            from_lon="stop_lon",
        )
        .transform(with_stop_name, raw_stops, "location")
    )

    def build_position(method: str, lat: Column, lon: Column) -> Column:
        return F.struct(
            lat.alias("lat"), lon.alias("lon"), F.lit(method).alias("method")
        )

    progress = F.col("progress")
    stop_coords = (F.col("to_lat"), F.col("to_lon"))
    straight_line_coords = (
        _interpolate("from_lat", "to_lat", progress),
        _interpolate_longitude("from_lon", "to_lon", progress),
    )
    best_position = (
        F.when(F.isnull("to_lat"), build_position("unknown", *stop_coords))
        .when(progress == 1, build_position("at_stop", *stop_coords))
        .when(
            all_not_null("track_lat"),
            build_position("on_shape", F.col("track_lat"), F.col("track_lon")),
        )
        .when(
            all_not_null("from_lat"),
            build_position("straight_line", *straight_line_coords),
        )
        .otherwise(build_position("next_stop", *stop_coords))
    )
    return enriched_trains.withColumn("best", best_position).select(
        *FEED_KEY,
        "updated_at",
        *LOCATION_FIELDS,
        "stop_name",
        "previous_stop_id",
        "progress",
        "best.*",
    )


def _compute_leg_progress(
    snapshots: DataFrame,
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    feeds: Sequence[str],
) -> DataFrame:
    """Return current trains with ``shape_id``, ``previous_stop_id`` and ``progress`` in [0, 1]."""
    fields = [*LOCATION_FIELDS, "start_date", "underway", "stop_time_updates"]
    location_updates = F.filter(
        "stop_time_updates", lambda update: update.stop_id == F.col("location")
    )
    prediction = F.get(location_updates, 0)
    planned_trips = map_live_to_planned_trips(timetable_trips, "shape_id")
    trains = materialize(
        current_trips(snapshots, fields, feeds)
        .filter("underway")
        .select(
            *FEED_KEY,
            "updated_at",
            *LOCATION_FIELDS,
            service_of_date("start_date").alias("service_id"),
            seconds_between(
                "updated_at", F.coalesce(prediction.arrival, prediction.departure)
            ).alias("due_in"),
        )
        .transform(skew_safe_join, planned_trips, ["trip_id", "service_id"], "left"),
        "planned-trains",
    )
    inbound_legs = (
        legs(
            _filter_by_ids(
                raw_stop_times, trains.selectExpr("planned_trip_id AS trip_id")
            )
        )
        .groupBy("trip_id", "to_stop_id")
        .agg(
            F.min_by("from_stop_id", "stop_sequence"),
            F.min_by("seconds", "stop_sequence"),
        )
        .toDF("planned_trip_id", "location", "previous_stop_id", "leg_seconds")
    )
    # Without a prediction or a scheduled duration, use the leg's midpoint to minimize the error.
    raw_progress = F.coalesce(1 - F.try_divide("due_in", "leg_seconds"), F.lit(0.5))
    progress = F.when(F.col("location_status") == "STOPPED_AT", 1.0).when(
        all_not_null("previous_stop_id"),
        F.least(F.greatest(raw_progress, F.lit(0.0)), F.lit(1.0)),
    )
    joined = skew_safe_join(
        trains, inbound_legs, ["planned_trip_id", "location"], "left"
    )
    return joined.withColumn("progress", progress)


def _snap_stops_to_track(
    trains: DataFrame, track: DataFrame, valid_stops: DataFrame, snap_metres: float
) -> DataFrame:
    """Return the distance along the shape for the stops at both ends of each train's leg."""
    leg_stop_ids = F.array("previous_stop_id", "location")
    stop_cells = (
        trains.select("shape_id", F.explode(leg_stop_ids).alias("stop_id"))
        .distinct()
        .join(valid_stops, "stop_id")
        .withColumn(
            "cell", F.explode(grid_cells_within(*STOP_POINT_COLUMNS, snap_metres))
        )
    )
    return (
        track.withColumn("cell", grid_cell(*SHAPE_POINT_COLUMNS, snap_metres))
        .join(stop_cells, ["shape_id", "cell"])
        .withColumn(
            "miss", great_circle_metres(*SHAPE_POINT_COLUMNS, *STOP_POINT_COLUMNS)
        )
        .filter(F.col("miss") <= snap_metres)
        .groupBy("shape_id", "stop_id")
        .agg(F.min(F.struct("miss", "metres_along"))["metres_along"])
    )


def _with_track_position(trains: DataFrame, track: DataFrame) -> DataFrame:
    """Add ``track_lat`` and ``track_lon``, interpolated at ``metres`` along the train's shape."""
    start = F.col("metres_before")
    end = F.col("metres_along")
    metres = F.col("metres")
    buckets = F.sequence(
        F.floor(start / _TRACK_BUCKET_METRES), F.floor(end / _TRACK_BUCKET_METRES)
    )
    segments = track.withColumnRenamed("shape_id", "track_id").withColumn(
        "stretch", F.explode(buckets)
    )
    join_condition = [
        F.col("shape_id") == F.col("track_id"),
        F.floor(metres / _TRACK_BUCKET_METRES) == F.col("stretch"),
        (start <= metres) & (metres < end),
    ]
    fraction = (metres - start) / (end - start)
    return trains.join(segments, join_condition, "left").select(
        *trains.columns,
        _interpolate("previous.shape_pt_lat", "shape_pt_lat", fraction).alias(
            "track_lat"
        ),
        _interpolate_longitude("previous.shape_pt_lon", "shape_pt_lon", fraction).alias(
            "track_lon"
        ),
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return skew_safe_join(df, ids.distinct(), ids.columns, "left_semi")


def _interpolate(start_col: str, end_col: str, fraction: Column) -> Column:
    return F.col(start_col) + fraction * (F.col(end_col) - F.col(start_col))


def _interpolate_longitude(start_col: str, end_col: str, fraction: Column) -> Column:
    """Like ``_interpolate``, but follow the shorter arc, even across the antimeridian."""

    def wrap_longitude(degrees: Column) -> Column:
        return F.pmod(degrees + 180, F.lit(360)) - 180

    return wrap_longitude(
        F.col(start_col) + fraction * wrap_longitude(F.col(end_col) - F.col(start_col))
    )
