"""Scheduled wait times for walking transfers between stations, computed with an as-of join.

Arrivals and departures are each aggregated to one row per station and time, which avoids row
explosion at busy stations. They are then unioned and ordered by time, and each arrival is matched
to the next departure.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.times import HOUR_SECONDS
from trackside.operators.stops import walkways, with_station
from trackside.operators.timetable import calls
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import Ordering, agg_following, with_running
from trackside.workspace import materialize


def transfer_connections(
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    raw_stops: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Count arrivals that connect to another trip, with wait times, per service and walkway."""
    walkways_df = walkways(transfers)
    transfer_stations = walkways_df.select(
        F.explode(F.array("from_stop_id", "to_stop_id")).alias("station_id")
    )
    station_calls = materialize(
        with_station(raw_stop_times, raw_stops)
        .transform(
            skew_safe_join, transfer_stations.distinct(), "station_id", "left_semi"
        )
        .transform(calls, "station_id", "arrives", "departs")
        .join(timetable_trips.select("trip_id", "service_id"), "trip_id"),
        "walkway-calls",
    )
    arrival_key = ["service_id", "from_stop_id", "arrives"]
    arrivals_by_trip = (
        station_calls.filter(all_not_null("arrives"))
        .withColumnRenamed("station_id", "from_stop_id")
        .groupBy(*arrival_key, F.col("trip_id").alias("only_trip"))
        .agg(F.count("*").alias("n_own"))
    )
    transfer_arrivals = (
        arrivals_by_trip.groupBy(*arrival_key)
        .agg(F.sum("n_own").alias("n_arrivals"))
        .join(walkways_df, "from_stop_id")
        .withColumn("clock", F.col("arrives") + F.col("walk_seconds"))
    )

    # If an arrival's own trip is the only one to depart next, use the next departure of another trip.
    n_same_trip = F.coalesce("n_own", F.lit(0))
    waits = F.stack(
        F.lit(2),
        F.col("n_arrivals") - n_same_trip,
        F.col("next_clock") - F.col("clock"),
        n_same_trip,
        F.col("other_trip_clock") - F.col("clock"),
    )
    group_cols = ("service_id", "from_stop_id", "to_stop_id", "walk_seconds")
    n_connected = F.sum(F.when(all_not_null("wait"), F.col("n")).otherwise(0))
    return (
        _with_next_departure(
            transfer_arrivals, _distinct_departure_times(station_calls)
        )
        .join(arrivals_by_trip, [*arrival_key, "only_trip"], "left")
        .select(*group_cols, waits.alias("n", "wait"))
        .filter(F.col("n") > 0)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_arrivals"),
            n_connected.alias("n_connected"),
            F.try_divide(F.sum(F.col("n") * F.col("wait")), n_connected).alias(
                "mean_wait_seconds"
            ),
            F.max("wait").alias("max_wait_seconds"),
        )
    )


def _distinct_departure_times(station_calls: DataFrame) -> DataFrame:
    """Return the distinct departure times per service and station.

    ``only_trip`` is set if exactly one trip departs at that time. ``other_trip_clock`` is the next
    departure time, or null if both times have the same ``only_trip``.
    """
    station_window = Window.partitionBy("service_id", "to_stop_id").orderBy("clock")
    next_is_same_trip = is_true(
        F.lead("only_trip").over(station_window) == F.col("only_trip")
    )
    return (
        station_calls.filter(all_not_null("departs"))
        .withColumnsRenamed({"station_id": "to_stop_id", "departs": "clock"})
        .groupBy("service_id", "to_stop_id", "clock")
        .agg(
            F.when(F.min("trip_id") == F.max("trip_id"), F.min("trip_id")).alias(
                "only_trip"
            )
        )
        .withColumn(
            "other_trip_clock",
            F.when(~next_is_same_trip, F.lead("clock").over(station_window)),
        )
    )


def _with_next_departure(
    transfer_arrivals: DataFrame, departures: DataFrame
) -> DataFrame:
    """Add ``next_clock``, its ``only_trip``, and the first ``other_trip_clock`` from then on."""
    time_ordering = Ordering(
        ["service_id", "to_stop_id"],
        ["clock", "is_departure", "from_stop_id"],
        F.floor(F.col("clock") / HOUR_SECONDS),
    )
    events = transfer_arrivals.withColumn("is_departure", F.lit(False)).unionByName(
        departures.withColumn("is_departure", F.lit(True)), allowMissingColumns=True
    )
    departure = F.when(F.col("is_departure"), F.struct("clock", "only_trip"))
    return (
        with_running(
            materialize(events, "walkers-and-departures"),
            time_ordering,
            next=agg_following(F.min, departure),
            other_trip_clock=agg_following(F.min, "other_trip_clock"),
        )
        .filter("NOT is_departure")
        .select(
            *transfer_arrivals.columns,
            F.col("next.clock").alias("next_clock"),
            "next.only_trip",
            "other_trip_clock",
        )
    )
