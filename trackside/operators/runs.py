"""Per-run analysis of the stored real-time history.

Data is aggregated to one row per run and snapshot time before window functions are applied.
Window partition size is therefore bounded by the number of snapshot times, regardless of how many
transit systems or duplicate rows share a trip id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.times import (
    TWO_POLLS_SECONDS,
    descending_time_key,
    add_seconds,
    seconds_between,
    window_start_from_index,
    window_index,
)
from trackside.operators.stops import with_stop_columns, with_stop_name
from trackside.schemas import RUN_KEY


def trip_runs(raw_trips: DataFrame) -> DataFrame:
    """Summarize each run's lifecycle: first/last times seen and underway, and its progress."""
    underway_at = F.when(F.col("underway"), F.col("updated_at"))
    return (
        raw_trips.filter(all_not_null(*RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(
            F.min("route_id").alias("route_id"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
            F.min(underway_at).alias("first_underway"),
            F.max(underway_at).alias("last_underway"),
            F.count_distinct("updated_at").alias("n_snapshots"),
            F.count_distinct("location").alias("n_locations"),
            F.min("num_stops_left").alias("min_stops_left"),
            F.bool_or(is_true("has_delay_alert")).alias("had_alert"),
        )
    )


def next_and_final_stops(
    raw_trips: DataFrame, updates: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Return the next and final stop of each underway trip per snapshot, with names and times.

    Stored predictions have no sequence column, so they are ordered by arrival time, falling back
    to departure time when the arrival is null.
    """
    key_cols = ["updated_at", "trip_id"]
    underway_keys = raw_trips.filter("underway").select(*key_cols).distinct()
    prediction = F.struct("time", "stop_id")
    return (
        updates.withColumn("time", F.coalesce("arrival", "departure"))
        .filter(all_not_null("trip_id", "stop_id", "time"))
        .groupBy(*key_cols)
        .agg(
            F.min(prediction)["stop_id"].alias("next_stop_id"),
            F.min("time").alias("next_time"),
            F.max(prediction)["stop_id"].alias("final_stop_id"),
            F.max("time").alias("final_time"),
        )
        .join(underway_keys, key_cols)
        .transform(with_stop_name, raw_stops, "next_stop_id", "next_stop_name")
        .transform(with_stop_name, raw_stops, "final_stop_id", "final_stop_name")
        .select(
            *key_cols,
            "next_stop_id",
            "next_stop_name",
            "next_time",
            "final_stop_id",
            "final_stop_name",
            "final_time",
            seconds_between("updated_at", "final_time").alias("seconds_to_go"),
        )
    )


def train_locations_replay(
    raw_trips: DataFrame,
    raw_stops: DataFrame,
    step_seconds: int = 900,
    max_age_seconds: int = TWO_POLLS_SECONDS,
) -> DataFrame:
    """Return each run's last known location every ``step_seconds``, excluding stale observations.

    Each observation is exploded to the few time steps it is valid for, which avoids a range join.
    """
    step_indices = F.sequence(
        window_index("updated_at", step_seconds),
        window_index(add_seconds("updated_at", max_age_seconds), step_seconds),
    )
    age = seconds_between("updated_at", "as_of")
    latest = F.min(F.struct(descending_time_key("updated_at"), "location"))
    return (
        _filter_located_trips(raw_trips)
        .withColumn("step", F.explode(step_indices))
        .withColumn("as_of", window_start_from_index("step", step_seconds))
        .filter((age >= 0) & (age < max_age_seconds))
        .groupBy("as_of", *RUN_KEY)
        .agg(
            F.max("updated_at").alias("updated_at"),
            latest["location"].alias("location"),
        )
        .transform(
            with_stop_columns,
            raw_stops,
            "location",
            stop_name="stop_name",
            stop_lat="stop_lat",
            stop_lon="stop_lon",
        )
    )


def stalled_trains(
    raw_trips: DataFrame, raw_stops: DataFrame, min_seconds: float = TWO_POLLS_SECONDS
) -> DataFrame:
    """Find periods of at least ``min_seconds`` in which an underway run stayed at one location."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("updated_at")
    location_changed = ~F.lag("location").over(run_window).eqNullSafe(F.col("location"))
    return (
        _filter_located_trips(raw_trips)
        .groupBy(*RUN_KEY, "updated_at")
        .agg(F.min("location").alias("location"))
        .withColumn("moved_at", F.when(location_changed, F.col("updated_at")))
        .withColumn("first_seen", F.max("moved_at").over(run_window))
        .groupBy(*RUN_KEY, "first_seen", "location")
        .agg(F.max("updated_at").alias("last_seen"), F.count("*").alias("n_sightings"))
        .withColumn("stalled_seconds", seconds_between("first_seen", "last_seen"))
        .filter(F.col("stalled_seconds") >= min_seconds)
        .transform(with_stop_name, raw_stops, "location")
        .select(
            *RUN_KEY,
            "first_seen",
            "last_seen",
            "location",
            "stop_name",
            "stalled_seconds",
            "n_sightings",
        )
    )


def abandoned_runs(
    raw_trips: DataFrame, raw_stops: DataFrame, min_stops_left: int = 5
) -> DataFrame:
    """Find runs that dropped out of the feed with at least ``min_stops_left`` stops remaining.

    A run must have been underway at some point. Its location and remaining stops come from its
    latest record, underway or not. Its route must still be reported in the next five-minute
    window, which rules out feed outages and the end of data collection.
    """
    latest_record = F.min(
        F.struct(
            descending_time_key("updated_at"),
            "num_stops_left",
            "location",
            "route_id",
            "updated_at",
        )
    )
    reported_windows = raw_trips.select(
        "route_id", window_index("updated_at").alias("window")
    ).distinct()
    return (
        raw_trips.filter(all_not_null(*RUN_KEY))
        .groupBy(*RUN_KEY)
        .agg(latest_record.alias("last"), F.bool_or("underway").alias("was_underway"))
        .filter("was_underway")
        .select(
            *RUN_KEY, "last.*", (window_index("last.updated_at") + 1).alias("window")
        )
        .filter(F.col("num_stops_left") >= min_stops_left)
        .join(reported_windows, ["route_id", "window"], "left_semi")
        .transform(with_stop_name, raw_stops, "location")
        .withColumnRenamed("updated_at", "last_seen")
        .select(
            *RUN_KEY, "route_id", "last_seen", "location", "stop_name", "num_stops_left"
        )
    )


def _filter_located_trips(raw_trips: DataFrame) -> DataFrame:
    located_trips = raw_trips.filter(
        F.col("underway") & all_not_null(*RUN_KEY, "location")
    )
    return located_trips.select(*RUN_KEY, "updated_at", "location")
