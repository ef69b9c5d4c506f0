"""Observed arrivals, headways and run times, inferred from each run's last prediction per stop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.gtfs import service_of_date
from trackside.functions.times import (
    HOUR_SECONDS,
    add_seconds,
    seconds_between,
    window_index,
)
from trackside.operators.flatten import explode_trips
from trackside.operators.timetable import calls
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import Ordering, with_previous
from trackside.schemas import RUN_KEY
from trackside.workspace import materialize

# Sort each stop's arrivals in one-minute blocks to spread busy stops across tasks and limit skew.
_ARRIVAL_BLOCK_SECONDS = 60


def observed_arrivals(
    snapshots: DataFrame, run_fields: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return the most recently predicted ``arrival`` per system, underway run and stop."""
    return (
        explode_trips(snapshots, *run_fields, "underway", "stop_time_updates")
        .filter(F.col("underway") & all_not_null("updated_at", *run_fields))
        .select("system_id", *run_fields, "updated_at", F.inline("stop_time_updates"))
        .filter(all_not_null("stop_id", "arrival"))
        .groupBy("system_id", *run_fields, "stop_id")
        .agg(F.max(F.struct("updated_at", "arrival"))["arrival"].alias("arrival"))
    )


def observed_headways(snapshots: DataFrame) -> DataFrame:
    """Return each arrival with the previous trip at that stop, on any route, and the headway."""
    arrival_ordering = Ordering(
        ["stop_id"],
        ["arrival", *RUN_KEY, "system_id"],
        window_index("arrival", _ARRIVAL_BLOCK_SECONDS),
    )
    return with_previous(observed_arrivals(snapshots), arrival_ordering).select(
        "system_id",
        *RUN_KEY,
        "stop_id",
        "arrival",
        F.col("previous.trip_id").alias("previous_trip_id"),
        seconds_between("previous.arrival", "arrival").alias("headway_seconds"),
    )


def headway_regularity(
    snapshots: DataFrame, bunching_threshold: float = 0.5
) -> DataFrame:
    """Compute headway regularity metrics per route and stop.

    ``expected_wait_seconds`` is the mean wait for a passenger arriving at a random time. A headway
    counts as bunched if it is shorter than ``bunching_threshold`` times the mean headway.
    """
    key_cols = ["route_id", "stop_id"]
    arrival_ordering = Ordering(
        key_cols, ["arrival"], window_index("arrival", HOUR_SECONDS)
    )
    # For simultaneous arrivals, one gets the gap since the previous timestamp and the rest get 0.
    gaps = F.stack(
        F.lit(2),
        seconds_between("previous.arrival", "arrival"),
        F.lit(1).cast("long"),
        F.lit(0.0),
        F.col("count") - 1,
    )
    gap, n = F.col("gap"), F.col("n")
    histogram = materialize(
        observed_arrivals(snapshots, [*RUN_KEY, "route_id"])
        .groupBy(*key_cols, "arrival")
        .count()
        .transform(with_previous, arrival_ordering, "count")
        .select(*key_cols, gaps.alias("gap", "n"))
        .filter(all_not_null("gap") & (n > 0))
        .groupBy(*key_cols, gap)
        .agg(F.sum(n).alias("n")),
        "gaps",
    )
    mean_gaps = histogram.groupBy(*key_cols).agg(
        (F.sum(n * gap) / F.sum(n)).alias("mean")
    )
    return (
        histogram.join(mean_gaps, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.sum(n).alias("n_gaps"),
            F.max("mean").alias("mean_gap_seconds"),
            F.max(gap).alias("max_gap_seconds"),
            F.try_divide(F.sum(n * gap * gap), 2 * F.sum(n * gap)).alias(
                "expected_wait_seconds"
            ),
            F.sum(
                F.when(gap < bunching_threshold * F.col("mean"), n).otherwise(0)
            ).alias("n_bunched"),
        )
    )


def excess_wait_time(
    snapshots: DataFrame, raw_stop_times: DataFrame, timetable_trips: DataFrame
) -> DataFrame:
    """Compute the observed, scheduled and excess mean wait for passengers arriving at random.

    The timetable is expanded over every service date referenced by a run, then filtered to the
    range between the route's first and last observed arrival at the stop. A wait is null if there
    are no headways to average.
    """
    key_cols = ["route_id", "stop_id"]
    run_fields = [*RUN_KEY, "route_id"]
    observed = observed_arrivals(snapshots, run_fields).select(*key_cols, "arrival")
    observed = materialize(observed.withColumn("seen", F.lit(True)), "arrivals")
    observed_ranges = observed.groupBy(key_cols).agg(
        F.min("arrival").alias("first"), F.max("arrival").alias("last")
    )

    runs = explode_trips(snapshots, *run_fields).filter(
        all_not_null("updated_at", *run_fields)
    )
    service_dates = runs.select(
        "start_date", service_of_date("start_date").alias("service_id")
    ).distinct()
    scheduled = (
        calls(raw_stop_times, "stop_id", "arrives")
        .join(timetable_trips, "trip_id")
        .transform(skew_safe_join, observed_ranges, key_cols)
        # One small row per calendar day, so this is safe to broadcast at any scale.
        .join(F.broadcast(service_dates), "service_id")
        .withColumn("arrival", add_seconds("start_date", F.col("arrives")))
        .filter(F.col("arrival").between(F.col("first"), F.col("last")))
        .select(*key_cols, "arrival", F.lit(False))
    )

    is_observed = F.col("seen")
    gap = seconds_between("previous.arrival", "arrival")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    def mean_wait(condition: Column) -> Column:
        return F.try_divide(sum_if(condition, gap * gap), 2 * sum_if(condition, gap))

    arrival_ordering = Ordering(
        [*key_cols, "seen"], ["arrival"], window_index("arrival", HOUR_SECONDS)
    )
    return (
        materialize(
            observed.union(scheduled)
            .groupBy(*key_cols, is_observed, "arrival")
            .count(),
            "instants",
        )
        .transform(with_previous, arrival_ordering)
        .groupBy(key_cols)
        .agg(
            sum_if(is_observed, F.col("count")).alias("n_observed"),
            sum_if(~is_observed, F.col("count")).alias("n_planned"),
            mean_wait(is_observed).alias("observed_wait_seconds"),
            mean_wait(~is_observed).alias("planned_wait_seconds"),
            (mean_wait(is_observed) - mean_wait(~is_observed)).alias(
                "excess_wait_seconds"
            ),
        )
    )


def observed_run_times(snapshots: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum run time between consecutive stops.

    Quantiles are computed from a histogram, so a busy leg needs only one row per distinct duration.
    """
    run_ordering = Ordering(
        ["system_id", *RUN_KEY],
        ["arrival", "stop_id"],
        window_index("arrival", HOUR_SECONDS),
    )
    quantiles = F.percentile("seconds", [0.5, 0.9], F.col("count"))
    return (
        with_previous(observed_arrivals(snapshots), run_ordering)
        .filter(all_not_null("previous"))
        .groupBy(
            F.col("previous.stop_id").alias("from_stop_id"),
            F.col("stop_id").alias("to_stop_id"),
            seconds_between("previous.arrival", "arrival").alias("seconds"),
        )
        .count()
        .groupBy("from_stop_id", "to_stop_id")
        .agg(
            F.sum("count").alias("n_legs"),
            quantiles[0].alias("median_seconds"),
            quantiles[1].alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
