"""Operators with other than their default parameters, against their SQL changed to match."""

import pytest

from tests.comparing import assert_matches_sql
from trackside.operators import current, feed_health, geometry, journeys, overlap, runs
from trackside.plans.catalog import get_equivalent_sql
from trackside.sources.tables import read_tables


@pytest.fixture
def check(spark, messy_dir):
    def compare(
        operator, tables: str, sql_changes: dict[str, str], **parameters
    ) -> None:
        sql = get_equivalent_sql(operator.__name__)
        for default, changed in sql_changes.items():
            assert default in sql
            sql = sql.replace(default, changed)
        result = operator(*read_tables(spark, messy_dir, *tables.split()), **parameters)
        assert_matches_sql(result, sql, messy_dir)

    return compare


@pytest.mark.parametrize("percent", [25, 30, 50, 100])
def test_overlap_filters_lose_no_pair_at_any_threshold(check, percent):
    threshold = {"10 * n_shared >= n_either": f"100 * n_shared >= {percent} * n_either"}
    tables = "raw_stop_times timetable_trips"
    check(overlap.route_overlap, tables, threshold, min_overlap=percent / 100)


@pytest.mark.parametrize("metres", [0, 45, 5000])
def test_nearest_station_within_any_radius(check, metres):
    radius = {"metres <= 100": f"metres <= {metres}", "0.001": "1"}
    check(geometry.nearest_stations, "shapes raw_stops", radius, radius_metres=metres)


def test_replay_in_steps_shorter_than_the_age_limit(check):
    changes = {"15 MINUTE": "2 MINUTE", "600 SECOND": "500 SECOND"}
    tables = "raw_trips raw_stops"
    check(
        runs.train_locations_replay,
        tables,
        changes,
        step_seconds=120,
        max_age_seconds=500,
    )


def test_every_spell_is_a_stall_of_at_least_no_time(check):
    check(runs.stalled_trains, "raw_trips raw_stops", {">= 600": ">= 0"}, min_seconds=0)


def test_outages_of_other_feeds(check):
    changes = {"'1', 'A', 'B', 'G', 'J', 'L', 'N', 'SIR'": "'sir'", "> 600": "> 299.5"}
    check(
        feed_health.feed_outages,
        "feed_snapshots",
        changes,
        gap_seconds=299.5,
        feeds=["sir"],
    )


def test_board_of_one_train(check):
    check(
        current.arrival_board, "feed_snapshots raw_stops", {"<= 3": "<= 1"}, n_trains=1
    )


@pytest.mark.parametrize("origin", ["a", "unheard of"])
def test_saturday_journeys_from_another_origin(check, origin):
    check(
        journeys.earliest_arrivals,
        "raw_stop_times timetable_trips raw_stops transfers",
        {"X00": origin, "50400": "51000", "Weekday": "Saturday"},
        origin=origin,
        start_seconds=51_000,
        service_id="Saturday",
    )
