"""Data quality checks for the stored real-time history and the loaded timetable."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.gtfs import clock_seconds
from trackside.functions.times import (
    EPOCH,
    FIRST_WINDOW,
    WINDOW_SECONDS,
    timestamp_lit,
    window_start_from_index,
    window_index,
    window_key,
)
from trackside.operators.timetable import trip_call_ordering, calls
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import agg_preceding, with_running
from trackside.primitives.unions import union_tagged
from trackside.schemas import RAW_TRIPS
from trackside.workspace import materialize


def window_calendar(
    df: DataFrame, end: datetime, start: datetime = FIRST_WINDOW
) -> DataFrame:
    """Count rows per five-minute window in ``[start, end)``, including empty windows as 0."""
    start_index, end_index = (
        (bound - EPOCH).total_seconds() / WINDOW_SECONDS for bound in (start, end)
    )
    if not (start_index.is_integer() and end_index.is_integer()):
        raise ValueError("a calendar starts and ends on a five-minute boundary")
    window_counts = (
        df.filter(F.col("updated_at") >= timestamp_lit(start))
        .filter(F.col("updated_at") < timestamp_lit(end))
        .groupBy(window_index("updated_at").alias("id"))
        .count()
    )
    return (
        df.sparkSession.range(int(start_index), int(end_index))
        .join(window_counts, "id", "left")
        .select(
            window_key(window_start_from_index("id")).alias("window_key"),
            window_start_from_index("id").alias("window_start"),
            window_start_from_index(F.col("id") + 1).alias("window_end"),
            F.coalesce("count", F.lit(0)).alias("n_rows"),
        )
    )


def live_table_reconciliation(raw_trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Find trips in each snapshot whose stored and expected prediction counts differ.

    Only the first and last predictions are stored, so at most two are expected per trip row.
    """
    key_cols = ("updated_at", "trip_id")
    expected = raw_trips.select(
        *key_cols, F.lit(1), F.least("num_stops_left", F.lit(2)), F.lit(0)
    )
    stored = updates.select(*key_cols, F.lit(0), F.lit(0), F.lit(1))
    count_cols = ("n_trip_rows", "expected_updates", "stored_updates")
    return (
        expected.union(stored)
        .toDF(*key_cols, *count_cols)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(F.col("expected_updates") != F.col("stored_updates"))
    )


def live_quality_checks(raw_trips: DataFrame) -> DataFrame:
    """Count total and failing trip rows per day and data quality rule.

    In addition to the row-level rules, ``repeated_row`` counts exact duplicates after the first,
    and ``conflicting_row`` counts all rows of a trip that has differing records in one snapshot.
    """
    underway = F.col("underway")
    copies = F.col("copies")
    row_rules = {
        "missing_id": ~all_not_null("trip_id", "start_date", "route_id"),
        "bad_direction": ~is_true(F.col("direction").isin("N", "S")),
        "no_location": underway & F.isnull("location"),
        "future_position": underway
        & (F.col("last_position_update") > F.col("updated_at")),
    }
    has_conflict = all_not_null("trip_id") & (F.count("*") > 1)
    failure_counts = {
        **{
            rule: F.sum(F.when(fails, copies).otherwise(0))
            for rule, fails in row_rules.items()
        },
        "repeated_row": F.sum(copies - 1),
        "conflicting_row": F.when(has_conflict, F.sum(copies)).otherwise(0),
    }
    return (
        raw_trips.groupBy(*RAW_TRIPS.names)
        .agg(F.count("*").alias("copies"))
        .groupBy("updated_at", "trip_id")
        .agg(
            F.sum(copies).alias("n_rows"),
            *(n.alias(rule) for rule, n in failure_counts.items())
        )
        .groupBy(F.col("updated_at").cast("date").alias("day"))
        .agg(*(F.sum(name).alias(name) for name in ("n_rows", *failure_counts)))
        .unpivot(["day", "n_rows"], list(failure_counts), "rule", "n_failed")
        .select("day", "rule", "n_rows", "n_failed")
    )


def unknown_live_stops(
    raw_trips: DataFrame, updates: DataFrame, raw_stops: DataFrame
) -> DataFrame:
    """Find real-time stop ids missing from the timetable, with counts and first/last seen times."""
    locations = raw_trips.select("location", "trip_id", "updated_at", F.lit(True))
    predictions = updates.select("stop_id", "trip_id", "updated_at", F.lit(False))
    return (
        locations.union(predictions)
        .toDF("stop_id", "trip_id", "updated_at", "is_location")
        .filter(all_not_null("stop_id"))
        .transform(skew_safe_join, raw_stops, "stop_id", "left_anti")
        .groupBy("stop_id")
        .agg(
            F.count_if("is_location").alias("n_locations"),
            F.count_if(~F.col("is_location")).alias("n_updates"),
            F.count_distinct("trip_id").alias("n_trip_ids"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
    )


def timetable_integrity(
    raw_stop_times: DataFrame,
    timetable_trips: DataFrame,
    raw_stops: DataFrame,
    shapes: DataFrame,
    transfers: DataFrame,
) -> DataFrame:
    """Return timetable integrity violations, one row per ``rule`` and offending ``id``.

    Rules cover referential integrity, trips with fewer than two calls, malformed times, and
    times that decrease within a trip.
    """

    def find_missing_ids(source_df: DataFrame, reference_df: DataFrame) -> DataFrame:
        ids = source_df.toDF("id").filter(all_not_null("id")).distinct()
        return ids.join(reference_df.toDF("id"), "id", "left_anti")

    stop_ids = raw_stops.select("stop_id")
    trip_ids = timetable_trips.select("trip_id")
    transfer_stop_ids = transfers.select(
        F.explode(F.array("from_stop_id", "to_stop_id"))
    )
    arrival = clock_seconds("arrival_time")
    departure = clock_seconds("departure_time")
    is_malformed = (all_not_null("arrival_time") & arrival.isNull()) | (
        all_not_null("departure_time") & departure.isNull()
    )
    trip_flags = materialize(
        raw_stop_times.groupBy("trip_id").agg(
            (F.min("stop_sequence") < F.max("stop_sequence")).alias("has_two_calls"),
            F.bool_or(is_malformed).alias("has_bad_clock"),
        ),
        "called-trips",
    )
    violations = {
        "unknown_stop": find_missing_ids(raw_stop_times.select("stop_id"), stop_ids),
        "unknown_trip": find_missing_ids(trip_flags.select("trip_id"), trip_ids),
        "unknown_shape": find_missing_ids(
            timetable_trips.select("shape_id"), shapes.select("shape_id").distinct()
        ),
        "unknown_parent": find_missing_ids(
            raw_stops.select("parent_station"), stop_ids
        ),
        "unknown_transfer_stop": find_missing_ids(transfer_stop_ids, stop_ids),
        "short_trip": find_missing_ids(
            trip_ids, trip_flags.filter("has_two_calls").select("trip_id")
        ),
        "bad_clock": trip_flags.filter("has_bad_clock").select("trip_id"),
        "backward_time": _find_non_monotonic_trips(raw_stop_times),
    }
    return union_tagged(
        {rule: ids.toDF("id") for rule, ids in violations.items()}, "rule"
    )


def _find_non_monotonic_trips(raw_stop_times: DataFrame) -> DataFrame:
    arrival = F.col("arrives")
    departure = F.col("departs")
    return (
        calls(raw_stop_times, "arrives", "departs")
        .transform(
            with_running,
            trip_call_ordering(),
            latest=agg_preceding(F.max, F.greatest(arrival, departure)),
        )
        .filter((departure < arrival) | (F.least(arrival, departure) < F.col("latest")))
        .select("trip_id")
        .distinct()
    )
