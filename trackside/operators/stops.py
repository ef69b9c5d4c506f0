"""Stop table lookups, the station hierarchy and walking transfers between stops.

The stop table grows with the network, so lookups do not force a broadcast. Spark broadcasts it
when it is below the session's threshold, and otherwise shuffles and splits skewed stop keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions.gtfs import is_possible_transfer, is_station
from trackside.primitives.graphs import connected_components, find_roots
from trackside.primitives.joins import skew_safe_join


def with_stop_columns(
    rows: DataFrame, raw_stops: DataFrame, on: str, **columns: str
) -> DataFrame:
    """Left join stop columns, given as ``alias="stop_column"``, using the stop id column ``on``.

    Rows with a null or unmatched stop id get nulls. ``raw_stops`` must be unique on ``stop_id``.
    """
    aliased_cols = (F.col(column).alias(name) for name, column in columns.items())
    lookup_df = raw_stops.select(F.col("stop_id").alias(on), *aliased_cols)
    return skew_safe_join(rows, lookup_df, on, "left")


def with_stop_name(
    rows: DataFrame, raw_stops: DataFrame, on: str = "stop_id", name: str = "stop_name"
) -> DataFrame:
    """Add the stop name for the stop id in column ``on``."""
    return with_stop_columns(rows, raw_stops, on, **{name: "stop_name"})


def with_station(
    rows: DataFrame, raw_stops: DataFrame, on: str = "stop_id", name: str = "station_id"
) -> DataFrame:
    """Add the parent station id for the stop id in column ``on``, falling back to the stop id."""
    with_parent = with_stop_columns(rows, raw_stops, on, **{name: "parent_station"})
    return with_parent.withColumn(name, F.coalesce(name, on))


def walkways(transfers: DataFrame) -> DataFrame:
    """Return each possible one-way transfer between different stops and its min ``walk_seconds``.

    Null or negative transfer times are treated as 0.
    """
    walk_seconds = F.greatest("min_transfer_time", F.lit(0)).cast("long")
    return (
        transfers.filter(
            is_possible_transfer() & (F.col("from_stop_id") != F.col("to_stop_id"))
        )
        .groupBy("from_stop_id", "to_stop_id")
        .agg(F.min(walk_seconds).alias("walk_seconds"))
    )


def stop_stations(raw_stops: DataFrame) -> DataFrame:
    """Resolve each stop to its root station by following parent links to any depth.

    ``depth`` is the number of links followed. If the chain has a missing parent or a cycle, the
    station id, station name and depth are null.
    """
    nodes = raw_stops.select("stop_id", "parent_station", is_station())
    roots = find_roots(nodes.toDF("node", "parent", "is_root"))
    resolved_stops = with_stop_name(
        roots.toDF("stop_id", "station_id", "depth"),
        raw_stops,
        "station_id",
        "station_name",
    )
    return (
        raw_stops.select("stop_id")
        .join(resolved_stops, "stop_id", "left")
        .select("stop_id", "station_id", "station_name", "depth")
    )


def station_complexes(raw_stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Group stations into complexes, the connected components of the undirected walkway graph.

    A complex uses the id and name of its station with the smallest id. A station without walkways
    forms its own complex.
    """
    stations = raw_stops.filter(is_station()).select("stop_id")
    edges = (
        walkways(transfers)
        .select(
            F.col("from_stop_id").alias("source"), F.col("to_stop_id").alias("target")
        )
        .join(stations.toDF("source"), "source", "left_semi")
        .join(stations.toDF("target"), "target", "left_semi")
    )
    members = stations.join(
        connected_components(edges).toDF("stop_id", "complex_id"), "stop_id", "left"
    ).withColumn("complex_id", F.coalesce("complex_id", "stop_id"))
    complexes = (
        members.groupBy("complex_id")
        .agg(F.count("*").alias("n_stations"))
        .transform(with_stop_name, raw_stops, "complex_id", "complex_name")
    )
    return skew_safe_join(members, complexes, "complex_id").select(
        "stop_id", "complex_id", "complex_name", "n_stations"
    )
