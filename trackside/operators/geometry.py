"""Track distance calculations and spatial joins between shapes and stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.geo import (
    great_circle_metres,
    grid_cell,
    grid_cells_within,
    is_valid_coordinate,
)
from trackside.functions.gtfs import is_station
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import (
    Ordering,
    order_by_number,
    distinct_in_blocks,
    agg_preceding,
    with_previous,
    with_running,
)
from trackside.schemas import RAW_STOPS, SHAPES
from trackside.workspace import materialize

SHAPE_POINT_COLUMNS = ("shape_pt_lat", "shape_pt_lon")
STOP_POINT_COLUMNS = ("stop_lat", "stop_lon")


def shape_point_ordering() -> Ordering:
    """Return the ordering of each shape's points in ``measure_track_distances``."""
    return Ordering(["shape_id"], ["shape_pt_sequence"], F.col("block"))


def tag_shape_points(
    shapes: DataFrame, raw_stops: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Left join shape points to all stations with identical coordinates.

    The join is null-safe and has no distance tolerance. ``within`` lists additional join keys,
    such as ``archive_id`` when the tables hold several timetable versions.
    """
    points = shapes.alias("point")
    stations = raw_stops.filter(is_station()).alias("station")
    key_pairs = [*zip(SHAPE_POINT_COLUMNS, STOP_POINT_COLUMNS), *zip(within, within)]
    join_conditions = [
        F.col(f"point.{a}").eqNullSafe(F.col(f"station.{b}")) for a, b in key_pairs
    ]
    return points.join(stations, join_conditions, "left").select(
        *(f"point.{name}" for name in within), *SHAPES.names, *RAW_STOPS.names
    )


def shape_stations(
    shapes: DataFrame, raw_stops: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the shape points that ``tag_shape_points`` matches to a station."""
    tagged = tag_shape_points(shapes, raw_stops, within)
    return tagged.filter(all_not_null("stop_id")).select(
        *within, *SHAPES.names, "stop_id", "stop_name"
    )


def measure_track_distances(shapes: DataFrame) -> DataFrame:
    """Return valid shape points with the ``previous`` point and cumulative ``metres_along``."""
    segment_metres = great_circle_metres(
        *(f"previous.{name}" for name in SHAPE_POINT_COLUMNS), *SHAPE_POINT_COLUMNS
    )
    return (
        shapes.filter(is_valid_coordinate(*SHAPE_POINT_COLUMNS))
        .select(*SHAPES.names)
        .transform(
            distinct_in_blocks, order_by_number(["shape_id"], "shape_pt_sequence")
        )
        .transform(with_previous, shape_point_ordering(), *SHAPE_POINT_COLUMNS)
        .withColumn("step_metres", F.coalesce(segment_metres, F.lit(0.0)))
        .transform(
            with_running,
            shape_point_ordering(),
            metres_before=agg_preceding(F.sum, "step_metres"),
        )
        .withColumn("metres_before", F.coalesce("metres_before", F.lit(0.0)))
        .withColumn("metres_along", F.col("metres_before") + F.col("step_metres"))
        .drop("step_metres")
    )


def shape_station_distances(shapes: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Number the stations along each shape and compute the track distance to and between them."""
    stations = _deduplicate_station_coordinates(raw_stops).withColumnsRenamed(
        dict(zip(STOP_POINT_COLUMNS, SHAPE_POINT_COLUMNS))
    )
    matched_stations = (
        measure_track_distances(shapes)
        .transform(skew_safe_join, stations, SHAPE_POINT_COLUMNS)
        .select(
            "shape_id",
            "block",
            "shape_pt_sequence",
            "stop_id",
            "stop_name",
            "metres_along",
        )
    )
    return with_running(
        materialize(matched_stations, "track-stations"),
        shape_point_ordering(),
        n_before=agg_preceding(F.sum, F.lit(1)),
        metres_before=agg_preceding(F.max, "metres_along"),
    ).select(
        "shape_id",
        "shape_pt_sequence",
        (F.coalesce("n_before", F.lit(0)) + 1).cast("int").alias("station_number"),
        "stop_id",
        "stop_name",
        "metres_along",
        (F.col("metres_along") - F.col("metres_before")).alias("metres_from_previous"),
    )


def nearest_stations(
    shapes: DataFrame, raw_stops: DataFrame, radius_metres: float = 100.0
) -> DataFrame:
    """Return each shape point with its nearest station within the radius, or nulls if none.

    Each distinct coordinate pair is evaluated once, and only against stations whose search radius
    overlaps its grid cell.
    """
    station_cells = _deduplicate_station_coordinates(raw_stops).withColumn(
        "cell", F.explode(grid_cells_within(*STOP_POINT_COLUMNS, radius_metres))
    )
    nearest = (
        shapes.filter(is_valid_coordinate(*SHAPE_POINT_COLUMNS))
        .select(*SHAPE_POINT_COLUMNS)
        .distinct()
        .withColumn("cell", grid_cell(*SHAPE_POINT_COLUMNS, radius_metres))
        .transform(skew_safe_join, station_cells, "cell")
        .withColumn(
            "metres", great_circle_metres(*SHAPE_POINT_COLUMNS, *STOP_POINT_COLUMNS)
        )
        .filter(F.col("metres") <= radius_metres)
        .groupBy(*SHAPE_POINT_COLUMNS)
        .agg(F.min(F.struct("metres", "stop_id", "stop_name")).alias("nearest"))
    )
    return skew_safe_join(
        shapes.select(*SHAPES.names).distinct(), nearest, SHAPE_POINT_COLUMNS, "left"
    ).select(
        "shape_id",
        "shape_pt_sequence",
        "nearest.stop_id",
        "nearest.stop_name",
        "nearest.metres",
    )


def _deduplicate_station_coordinates(raw_stops: DataFrame) -> DataFrame:
    """Return one station per valid coordinate pair, keeping the smallest ``stop_id``."""
    return (
        raw_stops.filter(is_station() & is_valid_coordinate(*STOP_POINT_COLUMNS))
        .groupBy(*STOP_POINT_COLUMNS)
        .agg(F.min(F.struct("stop_id", "stop_name")).alias("station"))
        .select(*STOP_POINT_COLUMNS, "station.*")
    )
