"""Single-source journey planning to every station, using any number of rides and walks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.times import HOUR_SECONDS
from trackside.operators.network import station_legs
from trackside.operators.stops import walkways, with_station
from trackside.operators.timetable import trip_call_ordering, calls
from trackside.primitives.graphs import Expand, build_edge_expander, least_costs
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import agg_preceding, with_position, with_running
from trackside.workspace import materialize

# Hops between materializations of the search state. Searches always run until convergence.
_RIDING_HOPS = 8
_WALKING_HOPS = 3


def shortest_ride_times(
    raw_stop_times: DataFrame, raw_stops: DataFrame, transfers: DataFrame, origin: str
) -> DataFrame:
    """Return the minimum ride and walk ``seconds`` to each reachable station, ignoring waits."""
    rides = station_legs(raw_stop_times, raw_stops, timed=True).filter(
        all_not_null("seconds")
    )
    ride_edges = rides.selectExpr("source", "target", "seconds AS weight")
    edges = materialize(ride_edges.union(walkways(transfers)), "rides-and-walks")
    initial_frontier = _build_origin_frontier(transfers.sparkSession, origin, 0)
    return least_costs(initial_frontier, build_edge_expander(edges, _RIDING_HOPS)).toDF(
        "station_id", "seconds"
    )


def fewest_rides(
    raw_stop_times: DataFrame, raw_stops: DataFrame, transfers: DataFrame, origin: str
) -> DataFrame:
    """Return the minimum number of rides to each reachable station. Walks have zero cost.

    Each stop pattern is boarded once, at its first reached call, which avoids generating all
    pairs of its calls.
    """
    pattern_calls = materialize(
        with_station(
            _deduplicate_trips_by_pattern(raw_stop_times), raw_stops, name="node"
        ),
        "lines",
    )
    expand_walks = _build_walk_expander(
        walkways(transfers).withColumn("walk_seconds", F.lit(0)), pattern_calls
    )

    def expand(frontier: DataFrame) -> DataFrame:
        boardings = (
            skew_safe_join(pattern_calls, frontier, "node")
            .groupBy("trip_id", "cost")
            .agg(F.min("position").alias("boarded_at"))
        )
        alightings = (
            skew_safe_join(pattern_calls, boardings, "trip_id")
            .filter(F.col("position") > F.col("boarded_at"))
            .select("node", F.col("cost") + 1)
        )
        return expand_walks(frontier.union(alightings))

    ride_counts = least_costs(
        _build_origin_frontier(transfers.sparkSession, origin, 0), expand
    )
    return ride_counts.select("node", F.col("cost").cast("int")).toDF(
        "station_id", "n_rides"
    )


def earliest_arrivals(
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    raw_stops: DataFrame,
    transfers: DataFrame,
    origin: str,
    start_seconds: int = 14 * HOUR_SECONDS,
    service_id: str = "Weekday",
) -> DataFrame:
    """Return the earliest ``arrival_seconds`` at each station when leaving at ``start_seconds``.

    Each iteration expands the frontier (the stations whose arrival time just improved) by one ride
    and any subsequent walks. A rider may alight wherever the trip arrives no earlier than a
    departure that they could have boarded. Only trips boardable from the frontier are expanded.
    """
    service_trips = timetable_trips.filter(F.col("service_id") == service_id)
    timetable = materialize(
        skew_safe_join(raw_stop_times, service_trips, "trip_id", "left_semi")
        .transform(calls, "stop_id", "arrives", "departs")
        .filter(F.greatest("arrives", "departs") >= start_seconds)
        .transform(with_station, raw_stops, name="node")
        .drop("stop_id"),
        "timetable",
    )
    expand_walks = _build_walk_expander(walkways(transfers), timetable)
    boardable_departure = F.when(F.col("departs") >= F.col("cost"), F.col("departs"))

    def expand(frontier: DataFrame) -> DataFrame:
        boardings = skew_safe_join(timetable, frontier, "node").filter(
            boardable_departure.isNotNull()
        )
        trip_ids = boardings.select("trip_id").distinct()
        alightings = (
            skew_safe_join(timetable, trip_ids, "trip_id", "left_semi")
            .transform(skew_safe_join, frontier, "node", "left")
            .transform(
                with_running,
                trip_call_ordering(),
                boarded=agg_preceding(F.min, boardable_departure),
            )
            .filter(F.col("arrives") >= F.col("boarded"))
            .select("node", "arrives")
        )
        return expand_walks(frontier.union(alightings))

    initial_frontier = _build_origin_frontier(
        transfers.sparkSession, origin, start_seconds
    )
    return least_costs(initial_frontier, expand).toDF("station_id", "arrival_seconds")


def _build_origin_frontier(spark: SparkSession, origin: str, cost: int) -> DataFrame:
    single_row = spark.range(1, numPartitions=1)
    return single_row.select(
        F.lit(origin).alias("node"), F.lit(cost).cast("long").alias("cost")
    )


def _build_walk_expander(walks: DataFrame, station_calls: DataFrame) -> Expand:
    """Build an expander over walkways that also retains ``station_calls`` nodes with no walkway.

    The input is first reduced to the minimum cost per station, which avoids a join fan-out between
    a hub's calls and its walkways.
    """
    edges = walks.toDF("source", "target", "weight")
    expand_walks = build_edge_expander(
        edges, _WALKING_HOPS, nodes=station_calls.select("node")
    )
    return lambda frontier: expand_walks(
        frontier.groupBy("node").agg(F.min("cost").alias("cost"))
    )


def _deduplicate_trips_by_pattern(raw_stop_times: DataFrame) -> DataFrame:
    """Return the numbered calls of one representative trip per distinct stop pattern.

    Patterns are compared by a 128-bit fingerprint aggregated from per-call hashes, so no task has
    to hold a whole trip in memory.
    """
    numbered_calls = materialize(
        with_position(calls(raw_stop_times, "stop_id"), trip_call_ordering()).drop(
            "stop_sequence"
        ),
        "calls",
    )
    hash_aggs = (
        F.bit_xor(F.xxhash64(F.lit(seed), "position", "stop_id")) for seed in (1, 2)
    )
    representative_trips = (
        numbered_calls.groupBy("trip_id")
        .agg(F.struct(*hash_aggs).alias("fingerprint"))
        .groupBy("fingerprint")
        .agg(F.min("trip_id").alias("trip_id"))
    )
    return numbered_calls.join(representative_trips, "trip_id", "left_semi")
