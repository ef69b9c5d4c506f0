"""Track geometry, station hierarchy, journey planning and network centrality."""

from pyspark.sql import DataFrame, SparkSession

from trackside.operators import geometry, journeys, network, stops
from trackside.sources.tables import read_table, read_tables

# Default journey origin: the terminal shared by all rail systems.
CENTRAL_TERMINAL = "X00"


def tag_shape_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each shape point with the station at exactly the same coordinates, if any."""
    return geometry.tag_shape_points(
        *read_tables(spark, data_dir, "shapes", "raw_stops")
    )


def shape_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations along each shape in the current timetable."""
    return geometry.shape_stations(*read_tables(spark, data_dir, "shapes", "raw_stops"))


def shape_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shape's stations in order, with cumulative and inter-station track distances."""
    return geometry.shape_station_distances(
        *read_tables(spark, data_dir, "shapes", "raw_stops")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each shape point to the nearest station within 100 metres."""
    return geometry.nearest_stations(
        *read_tables(spark, data_dir, "shapes", "raw_stops")
    )


def stop_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each platform, entrance and boarding area to its ancestor station."""
    return stops.stop_stations(read_table(spark, data_dir, "raw_stops"))


def station_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into complexes connected by walking transfers."""
    return stops.station_complexes(
        *read_tables(spark, data_dir, "raw_stops", "transfers")
    )


def shortest_ride_times(
    spark: SparkSession, data_dir: str, origin: str = CENTRAL_TERMINAL
) -> DataFrame:
    """Compute the minimum travel time from the origin to each station, excluding waits."""
    tables = read_tables(spark, data_dir, "raw_stop_times", "raw_stops", "transfers")
    return journeys.shortest_ride_times(*tables, origin)


def fewest_rides(
    spark: SparkSession, data_dir: str, origin: str = CENTRAL_TERMINAL
) -> DataFrame:
    """Compute the minimum number of boardings from the origin to each station."""
    tables = read_tables(spark, data_dir, "raw_stop_times", "raw_stops", "transfers")
    return journeys.fewest_rides(*tables, origin)


def earliest_arrivals(
    spark: SparkSession, data_dir: str, origin: str = CENTRAL_TERMINAL
) -> DataFrame:
    """Compute the earliest arrival at each station, leaving the origin at 14:00 on a weekday."""
    table_names = ("raw_stop_times", "timetable_trips", "raw_stops", "transfers")
    return journeys.earliest_arrivals(
        *read_tables(spark, data_dir, *table_names), origin
    )


def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's centrality in the graph of scheduled train movements."""
    return network.station_rank(
        *read_tables(spark, data_dir, "raw_stop_times", "raw_stops")
    )


def approx_critical_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality: the fraction of shortest paths through each station."""
    tables = read_tables(spark, data_dir, "raw_stop_times", "raw_stops")
    return network.approx_critical_stations(*tables)
