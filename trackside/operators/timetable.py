"""Scheduled service analysis: calls, legs, frequencies, stopping patterns and peaks.

A call is one scheduled stop of a trip. Stop times may contain duplicates, and rows for the same
call are identical. ``calls`` deduplicates them, keeps only the columns an operator needs, and
partitions each trip's calls once for all subsequent ordered operations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.gtfs import clock_seconds
from trackside.operators.stops import with_station, with_stop_name
from trackside.primitives.ordered import (
    Ordering,
    order_by_number,
    distinct_in_blocks,
    agg_preceding,
    agg_following,
    get_top_n_per_group,
    with_position,
    with_position_by_ranges,
    with_previous,
    with_running,
)


def trip_call_ordering() -> Ordering:
    """Return the ordering of ``calls`` rows by ``stop_sequence`` within each trip."""
    return Ordering(["trip_id"], ["stop_sequence"], F.col("block"))


def filter_trip_ids(raw_stop_times: DataFrame, pattern: str = "_6") -> DataFrame:
    """Filter to stop times whose trip id contains a match for the regex ``pattern``."""
    return raw_stop_times.filter(F.col("trip_id").rlike(pattern))


def calls(raw_stop_times: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate stop times to one row per call, keeping ``columns``.

    ``columns`` may include ``arrives`` and ``departs``, the arrival and departure times in seconds.
    """
    time_cols = {
        "arrives": clock_seconds("arrival_time"),
        "departs": clock_seconds("departure_time"),
    }
    selected_cols = (
        time_cols[name].alias(name) if name in time_cols else name for name in columns
    )
    projected_df = raw_stop_times.select("trip_id", "stop_sequence", *selected_cols)
    return distinct_in_blocks(
        projected_df, order_by_number(["trip_id"], "stop_sequence")
    )


def legs(raw_stop_times: DataFrame, timed: bool = True) -> DataFrame:
    """Return one row per pair of consecutive calls, with the second call's ``stop_sequence``.

    If ``timed``, add ``seconds``, the time from departure to arrival (null if unknown or negative).
    """
    lag_cols = ["stop_id", "departs"] if timed else ["stop_id"]
    duration = F.col("arrives") - F.col("previous.departs")
    return (
        calls(raw_stop_times, *lag_cols, *(["arrives"] if timed else []))
        .transform(with_previous, trip_call_ordering(), *lag_cols)
        .filter(all_not_null("previous"))
        .select(
            "trip_id",
            "stop_sequence",
            F.col("previous.stop_id").alias("from_stop_id"),
            F.col("stop_id").alias("to_stop_id"),
            *([F.when(duration >= 0, duration).alias("seconds")] if timed else []),
        )
    )


def scheduled_run_times(raw_stop_times: DataFrame) -> DataFrame:
    """Compute train counts and scheduled run time statistics for each stop-to-stop leg.

    The exact median is computed from a histogram, so a busy leg needs only one row per distinct
    duration.
    """
    leg_count = F.col("count")
    return (
        legs(raw_stop_times)
        .groupBy("from_stop_id", "to_stop_id", "seconds")
        .count()
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.sum(leg_count).alias("n_legs"),
            F.sum(F.when(all_not_null("seconds"), leg_count).otherwise(0)).alias(
                "n_timed"
            ),
            F.min("seconds").alias("min_seconds"),
            F.percentile("seconds", 0.5, leg_count).alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def scheduled_frequency(
    raw_stop_times: DataFrame, timetable_trips: DataFrame
) -> DataFrame:
    """Compute the first and last departures and the headways per service, route and stop.

    Departures are pre-aggregated by time, which bounds the rows sorted in each window partition.
    """
    key_cols = ("service_id", "route_id", "stop_id")
    headway = F.col("departs") - F.lag("departs").over(
        Window.partitionBy(*key_cols).orderBy("departs")
    )
    n_departures = F.sum("count")
    first_departure = F.min("departs")
    last_departure = F.max("departs")
    return (
        calls(raw_stop_times, "stop_id", "departs")
        .join(timetable_trips, "trip_id")
        .groupBy(*key_cols, "departs")
        .agg(F.count("departs").alias("count"))
        .filter(F.col("count") > 0)
        .withColumn("gap", F.coalesce(headway, F.lit(0)))
        .groupBy(*key_cols)
        .agg(
            n_departures.alias("n_departures"),
            first_departure.alias("first_seconds"),
            last_departure.alias("last_seconds"),
            F.try_divide(last_departure - first_departure, n_departures - 1).alias(
                "mean_gap_seconds"
            ),
            F.when(n_departures > 1, F.max("gap")).alias("max_gap_seconds"),
        )
    )


def route_patterns(raw_stop_times: DataFrame, timetable_trips: DataFrame) -> DataFrame:
    """Return each distinct ``stop_ids`` sequence per route, with its trip count and direction."""
    ordered_stops = F.sort_array(F.collect_set(F.struct("stop_sequence", "stop_id")))
    return (
        raw_stop_times.groupBy("trip_id")
        .agg(ordered_stops["stop_id"].alias("stop_ids"))
        .join(timetable_trips, "trip_id")
        .groupBy("route_id", "stop_ids")
        .agg(
            F.count("*").alias("n_trips"),
            F.min("trip_id").alias("example_trip_id"),
            F.min("direction_id").alias("direction_id"),
        )
    )


def stop_patterns(raw_stop_times: DataFrame, timetable_trips: DataFrame) -> DataFrame:
    """Rank each route's stopping patterns, such as all-stop and express, by trip count."""
    return (
        route_patterns(raw_stop_times, timetable_trips)
        .withColumn("rarity", -F.col("n_trips"))
        .transform(with_position_by_ranges, ["route_id"], ["rarity", "example_trip_id"])
        .select(
            "route_id",
            F.col("position").cast("int").alias("pattern_rank"),
            "stop_ids",
            F.array_size("stop_ids").alias("n_stops"),
            "n_trips",
            "example_trip_id",
        )
    )


def fill_stop_times(raw_stop_times: DataFrame) -> DataFrame:
    """Return each call's time in seconds, linearly interpolating missing times.

    Interpolation uses the nearest timed calls and their positions in the trip, since sequence
    numbers can have arbitrary gaps.
    """
    known_time = F.coalesce(
        clock_seconds("arrival_time"), clock_seconds("departure_time")
    )
    known_point = F.when(all_not_null("known"), F.struct("position", "known"))
    time_delta = F.col("after.known") - F.col("before.known")
    position_offset = F.col("position") - F.col("before.position")
    position_delta = F.col("after.position") - F.col("before.position")
    interpolated_time = (
        F.col("before.known") + time_delta * position_offset / position_delta
    )
    return (
        calls(raw_stop_times.withColumn("known", known_time), "stop_id", "known")
        .transform(with_position, trip_call_ordering())
        .transform(
            with_running,
            trip_call_ordering(),
            before=agg_preceding(F.max, known_point),
            after=agg_following(F.min, known_point),
        )
        .select(
            "trip_id",
            "stop_sequence",
            "stop_id",
            F.coalesce(F.col("known").cast("double"), interpolated_time).alias(
                "time_seconds"
            ),
            (F.isnull("known") & interpolated_time.isNotNull()).alias("estimated"),
        )
    )


def peak_trains(raw_stop_times: DataFrame, timetable_trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trains per service and route, and when it first occurs.

    Start and end events are pre-aggregated by time, which bounds the rows the sweep line sorts.
    """
    key_cols = ("service_id", "route_id")
    arrival = clock_seconds("arrival_time")
    departure = clock_seconds("departure_time")
    events = F.stack(F.lit(2), "starts", F.lit(1), "ends", F.lit(-1)).alias(
        "clock", "step"
    )
    concurrent_trains = F.sum("step").over(
        Window.partitionBy(*key_cols).orderBy("clock")
    )
    return (
        raw_stop_times.groupBy("trip_id")
        .agg(
            F.least(F.min(arrival), F.min(departure)).alias("starts"),
            F.greatest(F.max(arrival), F.max(departure)).alias("ends"),
        )
        .filter(F.col("starts") < F.col("ends"))
        .join(timetable_trips, "trip_id")
        .select(*key_cols, events)
        .groupBy(*key_cols, "clock")
        .agg(
            F.count_if(F.col("step") > 0).alias("n_starts"), F.sum("step").alias("step")
        )
        .withColumn("running", concurrent_trains)
        .groupBy(*key_cols)
        .agg(
            F.sum("n_starts").alias("n_trips"),
            F.sum(-F.col("step") * F.col("clock")).alias("running_seconds"),
            F.max("running").alias("peak_trains"),
            F.min(F.struct(-F.col("running"), "clock"))["clock"].alias(
                "peak_at_seconds"
            ),
        )
    )


def busiest_stations(
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    raw_stops: DataFrame,
    n: int = 20,
) -> DataFrame:
    """Return the top ``n`` stations by number of scheduled calls for each ``service_id``."""
    station_counts = (
        calls(raw_stop_times, "stop_id")
        .join(timetable_trips, "trip_id")
        .groupBy("service_id", "route_id", "stop_id")
        .count()
        .transform(with_station, raw_stops)
        .groupBy("service_id", "station_id")
        .agg(
            F.sum("count").alias("n_calls"),
            F.count_distinct("route_id").alias("n_routes"),
        )
    )
    return (
        get_top_n_per_group(
            station_counts, ["service_id"], [F.desc("n_calls"), "station_id"], n
        )
        .transform(with_stop_name, raw_stops, "station_id", "station_name")
        .select(
            "service_id",
            "position",
            "station_id",
            "station_name",
            "n_calls",
            "n_routes",
        )
    )
