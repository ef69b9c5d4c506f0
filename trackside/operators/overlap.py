"""Find pairs of routes that share stops, using an exact set-similarity join.

A naive self-join on stop would be quadratic at a terminal that every system serves. The prefix
and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008) avoid that with no false negatives. Each route's stops are sorted by ascending frequency.
A candidate pair is generated at a stop only if the remaining stops of both routes could still
reach the threshold. Hubs sort last, so they rarely generate candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import (
    Ordering,
    agg_preceding,
    agg_following,
    with_running,
)
from trackside.workspace import materialize

# Keeps floating-point error from filtering out a pair that lies exactly on the threshold.
_EPSILON = 1e-9
_BLOCKS_PER_FREQUENCY = 256


def route_overlap(
    raw_stop_times: DataFrame, timetable_trips: DataFrame, min_overlap: float = 0.1
) -> DataFrame:
    """Return route pairs whose stop sets have a Jaccard similarity of at least ``min_overlap``."""
    if not 0 < min_overlap <= 1:
        raise ValueError("min_overlap must be above 0 and at most 1")
    route_stops = materialize(
        raw_stop_times.join(timetable_trips, "trip_id")
        .select("route_id", "stop_id")
        .distinct(),
        "route-stops",
    )
    union_size = F.col("n_stops_of_both") - F.col("n_shared")
    return (
        find_candidate_pairs(route_stops, min_overlap)
        .join(route_stops.withColumnRenamed("route_id", "shorter"), "shorter")
        .join(
            route_stops.withColumnRenamed("route_id", "longer"), ["longer", "stop_id"]
        )
        .groupBy("shorter", "longer", "n_stops_of_both")
        .agg(F.count("*").alias("n_shared"))
        .select(
            F.least("shorter", "longer").alias("route_a"),
            F.greatest("shorter", "longer").alias("route_b"),
            "n_shared",
            union_size.alias("n_either"),
            (F.col("n_shared") / union_size).alias("overlap"),
        )
        .filter(F.col("overlap") >= min_overlap)
    )


def find_candidate_pairs(route_stops: DataFrame, min_overlap: float) -> DataFrame:
    """Return the ``(shorter, longer)`` route pairs that pass the prefix and positional filters.

    ``route_stops`` must be distinct on ``(route_id, stop_id)``.
    """
    stop_frequencies = route_stops.groupBy("stop_id").agg(
        F.count("*").alias("n_routes")
    )
    frequency_ordering = Ordering(
        ["route_id"], ["n_routes", "spread", "stop_id"], F.struct("n_routes", "spread")
    )
    running_counts = {
        "n_before": agg_preceding(F.sum, F.lit(1)),
        "n_after": agg_following(F.sum, F.lit(1)),
    }
    n_remaining = F.coalesce("n_after", F.lit(0)) + 1
    ranked_stops = (
        skew_safe_join(route_stops, stop_frequencies, "stop_id")
        .withColumn("spread", F.pmod(F.hash("stop_id"), F.lit(_BLOCKS_PER_FREQUENCY)))
        .transform(with_running, frequency_ordering, **running_counts)
        .filter(F.col("n_routes") > 1)
        .select(
            "stop_id",
            "route_id",
            n_remaining.alias("n_left"),
            (F.coalesce("n_before", F.lit(0)) + n_remaining).alias("n_stops"),
        )
    )
    ranked_stops = materialize(ranked_stops, "stop-lists")

    # Routes with a and b stops meet the threshold if they share at least this fraction of a + b.
    min_shared_fraction = min_overlap / (1 + min_overlap) - _EPSILON
    remaining_fraction = F.col("n_left") / F.col("n_stops")
    shorter_prefixes = ranked_stops.filter(
        remaining_fraction >= 2 * min_shared_fraction
    ).alias("s")
    longer_prefixes = ranked_stops.filter(
        remaining_fraction >= min_overlap - _EPSILON
    ).alias("l")
    combined_size = F.col("s.n_stops") + F.col("l.n_stops")
    return (
        shorter_prefixes.join(longer_prefixes, "stop_id")
        .filter(
            F.struct("s.n_stops", "s.route_id") < F.struct("l.n_stops", "l.route_id")
        )
        .filter(F.least("s.n_left", "l.n_left") >= min_shared_fraction * combined_size)
        .select("s.route_id", "l.route_id", combined_size)
        .toDF("shorter", "longer", "n_stops_of_both")
        .distinct()
    )
