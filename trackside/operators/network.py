"""The station graph derived from the timetable, and its centrality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.operators.stops import with_station
from trackside.operators.timetable import legs
from trackside.primitives.betweenness import betweenness
from trackside.primitives.pagerank import pagerank
from trackside.workspace import materialize


def station_legs(
    raw_stop_times: DataFrame, raw_stops: DataFrame, timed: bool = False
) -> DataFrame:
    """Return one ``source`` to ``target`` edge per pair of consecutive stations on any trip.

    Self-loops are excluded. ``weight`` counts the trains. If ``timed``, ``seconds`` is the minimum
    travel time.
    """
    duration_aggs = [F.min("seconds").alias("seconds")] if timed else []
    # Pre-aggregate so that stations are looked up once per stop pair, not once per call.
    return (
        legs(raw_stop_times, timed)
        .groupBy("from_stop_id", "to_stop_id")
        .agg(F.count("*").alias("weight"), *duration_aggs)
        .transform(with_station, raw_stops, "from_stop_id", "source")
        .transform(with_station, raw_stops, "to_stop_id", "target")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"), *duration_aggs)
    )


def station_rank(
    raw_stop_times: DataFrame, raw_stops: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return each station's departures and PageRank ``score``, weighted by scheduled trains."""
    edges = materialize(station_legs(raw_stop_times, raw_stops), "station-legs")
    return pagerank(edges, damping).withColumnRenamed("node", "station_id")


def approx_critical_stations(
    raw_stop_times: DataFrame, raw_stops: DataFrame, max_error: float = 0.05
) -> DataFrame:
    """Estimate betweenness centrality: the share of fewest-stop paths through each station."""
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "source", "target"
    )
    symmetric_edges = (
        station_legs(raw_stop_times, raw_stops).select(both_directions).distinct()
    )
    estimates = betweenness(materialize(symmetric_edges, "neighbours"), max_error)
    return estimates.toDF("station_id", "n_neighbours", "betweenness")
