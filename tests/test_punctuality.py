"""Tests for lateness analysis across hourly partitions and for its shuffle behavior."""

import pytest

from tests.builders import time_after_noon, make_input_df, observation, stop_times
from tests.comparing import assert_rows_equal
from tests.test_scale import get_executed_plan
from trackside.operators import punctuality
from trackside.primitives import tasks

NOON = 12 * 3600


@pytest.fixture
def profile_of(spark, monkeypatch):
    """Build a lateness profile for stops A, B and C from scheduled starts and actual arrivals."""
    monkeypatch.setattr(tasks, "TASK_ROWS", 2)

    def build(**trains: tuple[int, dict[str, int]]):
        trips = []
        updates = []
        scheduled_trips = []
        stop_time_rows = []
        for name, (start, arrivals) in trains.items():
            scheduled_trips.append(
                {"trip_id": f"W_{name}", "route_id": "R", "service_id": "Weekday"}
            )
            stop_time_rows += stop_times(f"W_{name}", "ABC", NOON + 60 * start, 120)
            for stop_id, minute in arrivals.items():
                trips.append(observation(name, time_after_noon(minute)))
                times = {
                    "updated_at": time_after_noon(minute),
                    "arrival": time_after_noon(minute),
                }
                updates.append({"trip_id": name, "stop_id": stop_id} | times)
        return punctuality.lateness_profile(
            make_input_df(spark, "raw_trips", trips * 2),
            make_input_df(spark, "raw_stop_time_updates", updates * 2),
            make_input_df(spark, "timetable_trips", scheduled_trips),
            make_input_df(spark, "raw_stop_times", stop_time_rows * 2),
        )

    return build


def test_hotspots_do_not_shuffle_exploded_stops(profile_of):
    hotspots = punctuality.lateness_hotspots(profile_of(a=(57, {"A": 57, "C": 65})))
    assert_rows_equal(
        hotspots, [("R", "B", 1, 1, 120.0, 120.0), ("R", "C", 1, 1, 120.0, 120.0)]
    )
    # After runs are exploded into stops, only the per-stop aggregates are shuffled.
    assert (
        get_executed_plan(hotspots).split("Generate inline")[0].count("- Exchange") == 1
    )


def test_finds_leading_train_across_hour_boundary_in_one_shuffle(
    profile_of, monkeypatch
):
    executed_plans = {}
    materialize = punctuality.materialize

    def materialize_spy(df, label):
        executed_plans[label] = get_executed_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(punctuality, "materialize", materialize_spy)
    profile = profile_of(
        a=(40, {"A": 50}),
        b=(45, {"A": 60}),
        # Train d is on time and arrives between c and e.
        c=(100, {"A": 117}),
        d=(119, {"A": 119}),
        e=(105, {"A": 121}),
    )
    leaders = punctuality.knock_on_attribution(profile).select(
        "trip_id", "leader_trip_id"
    )
    assert_rows_equal(leaders, [("a", None), ("b", "a"), ("c", None), ("e", None)])
    assert executed_plans["late-runs"].count("Exchange hashpartitioning(stop_id") == 1
