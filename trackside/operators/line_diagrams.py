"""Line diagrams: all stop patterns of a route and direction, merged into one ordered list.

The pattern with the most stops is the main line. Every other station is assigned to the longest
pattern that calls at it, and is listed right after the *junction*: the last preceding station that
this pattern shares with a longer one. If the pattern only joins the line later, the station is
listed right before the junction. As a result, express and short-turning patterns add no stations
and branches stay contiguous. Where loops or dirty data make patterns conflict, the longer pattern
takes precedence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.operators.stops import with_stop_name
from trackside.operators.timetable import route_patterns
from trackside.primitives.graphs import least_costs
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import with_position_by_ranges
from trackside.workspace import materialize


def route_line_diagrams(
    raw_stop_times: DataFrame, timetable_trips: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Return one row per route, direction and station, with ``position`` as the drawing order.

    ``branch`` is 0 on the main line and increments for each further pattern that adds stations.
    ``junction_id`` is the station where that branch connects. ``n_trips`` counts the trips that
    call at the station, and ``n_starting`` and ``n_ending`` those that start and end there.
    Stops missing from ``raw_stops`` are dropped; ``timetable_integrity`` reports them.
    """
    visits = materialize(
        _pattern_visits(raw_stop_times, timetable_trips, raw_stops), "visits"
    )
    stations = materialize(_assign_station_branches(visits), "line-stations")

    # ``address`` is a hierarchical sort key: the junction's address plus the station's own offset.
    def expand(junctions: DataFrame) -> DataFrame:
        child_stations = stations.join(
            junctions.toDF("junction", "address"), "junction"
        )
        return child_stations.select(
            "node", F.concat("address", "offset").alias("cost")
        )

    root_stations = stations.filter(F.isnull("junction")).withColumnRenamed(
        "offset", "cost"
    )
    return (
        stations.join(least_costs(root_stations, expand), "node")
        .select(
            "node.*", "*", F.concat("cost", _offset_sort_key(0, 0, 0)).alias("address")
        )
        .transform(with_position_by_ranges, ["line"], ["address"])
        .transform(with_stop_name, raw_stops, "station_id", "station_name")
        .select(
            "line.*",
            F.col("position").cast("int"),
            "station_id",
            "station_name",
            "branch",
            F.col("junction.station_id").alias("junction_id"),
            "n_trips",
            "n_starting",
            "n_ending",
        )
    )


def _pattern_visits(
    raw_stop_times: DataFrame, timetable_trips: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Return one row per pattern and station, with the index of the first call as ``place``.

    The ``pattern`` key sorts by distinct stop count, then by trip count, both descending.
    """
    pattern_key = F.struct(
        (-F.size(F.array_distinct("stop_ids"))).alias("shortness"),
        (-F.col("n_trips")).alias("rarity"),
        "example_trip_id",
    )
    return (
        _impute_direction(route_patterns(raw_stop_times, timetable_trips))
        .select(
            F.struct("route_id", "direction_id").alias("line"),
            pattern_key.alias("pattern"),
            "n_trips",
            F.size("stop_ids").alias("n_calls"),
            F.posexplode("stop_ids").alias("place", "stop_id"),
        )
        .join(raw_stops, "stop_id")
        .withColumn("station_id", F.coalesce("parent_station", "stop_id"))
        .groupBy("pattern", "n_trips", F.struct("line", "station_id").alias("node"))
        .agg(
            F.min("place").alias("place"),
            F.bool_or(F.col("place") == F.col("n_calls") - 1).alias("is_last"),
        )
    )


def _impute_direction(patterns: DataFrame) -> DataFrame:
    """Fill a null ``direction_id`` from other patterns with the same route and first stop."""
    start_key = F.struct("route_id", F.get("stop_ids", 0))
    patterns = materialize(patterns.withColumn("start", start_key), "patterns")
    fallback_directions = patterns.groupBy("start").agg(
        F.min("direction_id").alias("likely")
    )
    joined = skew_safe_join(patterns, fallback_directions, "start")
    return joined.withColumn("direction_id", F.coalesce("direction_id", "likely"))


def _assign_station_branches(visits: DataFrame) -> DataFrame:
    """Return each line's stations with trip counts, ``branch``, ``junction`` and ``offset``."""
    n_trips = F.col("n_trips")
    stations = visits.groupBy("node").agg(
        F.min("pattern").alias("owner"),
        F.sum(n_trips).alias("n_trips"),
        F.sum(F.when(F.col("place") == 0, n_trips).otherwise(0)).alias("n_starting"),
        F.sum(F.when(F.col("is_last"), n_trips).otherwise(0)).alias("n_ending"),
    )
    branches = (
        stations.select("node.line", "owner")
        .distinct()
        .transform(with_position_by_ranges, ["line"], ["owner"])
        .select("owner", (F.col("position") - 1).cast("int").alias("branch"))
    )

    # Each pattern fit in a single row before being exploded, which bounds the partition size.
    pattern_window = Window.partitionBy("pattern")
    last_shared_node = F.last(
        F.when(F.col("owner") != F.col("pattern"), F.col("node")), ignorenulls=True
    )
    branch = F.col("branch")
    stop_index = F.col("place")
    offset = (
        F.when(all_not_null("leaves"), _offset_sort_key(1, -branch, stop_index))
        .when(all_not_null("joins"), _offset_sort_key(-1, branch, stop_index))
        .otherwise(_offset_sort_key(0, branch, stop_index))
    )
    return (
        visits.drop("n_trips")
        .transform(skew_safe_join, stations, "node")
        .withColumn("leaves", last_shared_node.over(pattern_window.orderBy(stop_index)))
        .withColumn(
            "joins", last_shared_node.over(pattern_window.orderBy(stop_index.desc()))
        )
        .filter(F.col("owner") == F.col("pattern"))
        .join(branches, "owner")
        .withColumns({"junction": F.coalesce("leaves", "joins"), "offset": offset})
    )


def _offset_sort_key(side: int, rank: Column | int, stop_index: Column | int) -> Column:
    """Build one ``address`` component. Side -1 sorts before the junction, and side 1 after it."""
    fields = {"side": side, "rank": rank, "place": stop_index}
    return F.array(
        F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    )
