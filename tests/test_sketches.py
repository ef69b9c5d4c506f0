"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tests.builders import time_after_noon, make_input_df, load_rows
from tests.comparing import assert_rows_equal, to_tuples
from trackside.jobs.trip_sketches import trip_sketches_table, update_trip_sketches
from trackside.operators.sketches import approx_distinct_trips, approx_frequent_stops
from trackside.plans import history


def assert_frequent_stop_estimates(result, counts: Counter) -> None:
    total = counts.total()
    estimates = {row.stop_id: row for row in result.collect()}
    assert {
        stop for stop, count in counts.items() if count >= total / 1000
    } <= estimates.keys()
    for stop_id, estimate, reported_total in estimates.values():
        assert reported_total == total
        assert 0 <= estimate - counts[stop_id] <= total / 4000
        assert counts[stop_id] >= total / 2000


def test_distinct_trips(spark, system_dir):
    trips = defaultdict(list)
    for row in load_rows(system_dir, "raw_stop_time_updates"):
        if row["stop_id"] is not None and row["trip_id"] is not None:
            for period in (str(row["updated_at"].date()), "all"):
                trips[row["stop_id"], period].append(row["trip_id"])
    estimates = to_tuples(history.approx_distinct_trips(spark, system_dir))
    assert sorted(row[:2] for row in estimates) == sorted(trips)
    for stop_id, period, n_rows, estimate in estimates:
        trip_ids = trips[stop_id, period]
        assert n_rows == len(trip_ids)
        assert abs(estimate - len(set(trip_ids))) <= 0.05 * len(set(trip_ids))


def test_daily_sketches_are_merged(spark, warehouse):
    for day, trip_ids in ((0, ["a", ""]), (1, ["x"]), (1, ["a", "b", "b"])):
        time = time_after_noon(1440 * day)
        rows = [
            {"stop_id": "P", "trip_id": trip_id, "updated_at": time}
            for trip_id in trip_ids
        ]
        update_trip_sketches(
            make_input_df(spark, "raw_stop_time_updates", rows), warehouse
        )
    assert_rows_equal(
        approx_distinct_trips(trip_sketches_table(warehouse).rows()),
        [("P", "2026-01-02", 2, 2), ("P", "2026-01-03", 3, 2), ("P", "all", 5, 3)],
    )


def test_position_age(spark, system_dir):
    ages = defaultdict(list)
    for row in load_rows(system_dir, "raw_trips"):
        if row["underway"] and row["last_position_update"]:
            age = row["updated_at"] - row["last_position_update"]
            ages[row["route_id"]].append(age.total_seconds())
    estimates = to_tuples(history.approx_position_age(spark, system_dir))
    assert len(estimates) == len(ages)
    for route_id, n_rows, *quantiles, max_age in estimates:
        exact_ages = sorted(ages[route_id])
        assert (n_rows, max_age) == (len(exact_ages), exact_ages[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in exact_ages
            assert (
                bisect_left(exact_ages, estimate) <= (probability + 0.001) * n_rows + 1
            )
            assert (
                bisect_right(exact_ages, estimate) >= (probability - 0.001) * n_rows - 1
            )


def test_frequent_stops(spark, system_dir):
    counts = Counter(
        row["stop_id"] for row in load_rows(system_dir, "raw_stop_time_updates")
    )
    del counts[None]
    assert_frequent_stop_estimates(
        history.approx_frequent_stops(spark, system_dir), counts
    )


def test_frequent_stops_when_cardinality_exceeds_sketch_capacity(spark):
    # One hub, 200 stops exactly at the threshold, and 500,000 stops that occur once.
    stop_expr = "CASE WHEN id % 1000 < 200 THEN id % 1000 WHEN id % 1000 < 500 THEN -1 ELSE id END"
    updates = spark.range(1_000_000, numPartitions=12).selectExpr(
        f"string({stop_expr}) AS stop_id"
    )
    counts = Counter(dict(to_tuples(updates.groupBy("stop_id").count())))
    assert_frequent_stop_estimates(approx_frequent_stops(updates), counts)
