"""Observations of underway runs at each snapshot time, joined from the two realtime tables."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.times import seconds_between
from trackside.schemas import RUN_KEY


def run_history_window() -> WindowSpec:
    """Return a window over a run's observations up to and including the current row.

    Partition size is bounded because a run has at most one observation per snapshot time.
    """
    return Window.partitionBy(*RUN_KEY).orderBy("updated_at")


def build_run_observations(raw_trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per underway run and snapshot time that has a predicted arrival.

    ``feed_arrival`` is the latest predicted arrival, and ``slip_seconds`` is its change since the
    run's previous observation. ``ends_there`` is true if that prediction appears to be for the
    terminus, the only stop with no predicted departure.
    """
    run_states = (
        raw_trips.filter(F.col("underway") & all_not_null(*RUN_KEY))
        .groupBy(*RUN_KEY, "updated_at")
        .agg(
            F.min("route_id").alias("route_id"),
            F.min("num_stops_left").alias("num_stops_left"),
            F.bool_or(is_true("has_delay_alert")).alias("alerted"),
            F.min(seconds_between("last_position_update", "updated_at")).alias(
                "position_age"
            ),
        )
    )
    terminus_arrival = F.max(F.when(F.isnull("departure"), F.col("arrival")))
    predictions = (
        updates.filter(all_not_null("trip_id", "arrival"))
        .groupBy("trip_id", "updated_at")
        .agg(
            F.max("arrival").alias("feed_arrival"),
            terminus_arrival.eqNullSafe(F.max("arrival")).alias("ends_there"),
        )
    )
    arrival_delta = seconds_between(
        F.lag("feed_arrival").over(run_history_window()), "feed_arrival"
    )
    return run_states.join(predictions, ["trip_id", "updated_at"]).withColumn(
        "slip_seconds", arrival_delta
    )
