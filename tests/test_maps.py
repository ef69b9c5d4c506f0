"""Tests for map positions and line diagrams, using networks small enough to verify by hand."""

import itertools

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    time_after_noon,
    make_input_df,
    load_rows,
    shape,
    snapshot,
    station,
    stop_times,
    make_trip,
)
from tests.comparing import assert_rows_equal, to_tuples
from trackside.operators.line_diagrams import route_line_diagrams
from trackside.operators.map_positions import train_map_positions
from trackside.operators.timetable import route_patterns
from trackside.plans import snapshots, timetable
from trackside.sources.tables import read_tables


def build_line_diagram(spark, *patterns: str):
    trip_ids = [f"t{i}" for i in range(len(patterns))]
    stop_time_rows = list(itertools.chain(*map(stop_times, trip_ids, patterns)))
    trips = [
        {"trip_id": trip_id, "route_id": "R", "direction_id": 0} for trip_id in trip_ids
    ]
    platform = {"stop_id": "c", "parent_station": "C"}
    return route_line_diagrams(
        make_input_df(spark, "raw_stop_times", stop_time_rows * 2),
        make_input_df(spark, "timetable_trips", trips),
        make_input_df(spark, "raw_stops", [*map(station, "ABCDEFGQXYZ"), platform]),
    )


def test_train_positions_are_interpolated_along_shape(spark):
    # The shape runs east from A, then the same distance north to B. The scheduled time is 400 seconds.
    stops = [station("A", 0.0, 0.0), station("B", 0.01, 0.01), station("C")]
    shape_points = shape(
        "bend", [(0.0, 0.0), (None, None), (0.0, 0.01), (0.0, 0.01), (0.01, 0.01)]
    )
    scheduled_trips = [
        {"trip_id": f"W_{shape_id}", "service_id": "Weekday", "shape_id": shape_id}
        for shape_id in ("bend", "unmapped")
    ]
    stop_time_rows = [
        row
        for trip in scheduled_trips
        for row in stop_times(trip["trip_id"], "AB", step=400)
    ]

    def make_train(label: str, trip_id: str, eta_seconds: int | None, **fields) -> dict:
        updates = [
            {
                "stop_id": "B",
                "arrival": (
                    None if eta_seconds is None else time_after_noon(0, eta_seconds)
                ),
            }
        ]
        return (
            make_trip(trip_id, route_id=label, location="B", stop_time_updates=updates)
            | fields
        )

    trains = [
        make_train("quarter", "bend", 300),
        make_train("three quarters", "bend", 100),
        make_train("untimed", "bend", None),
        make_train("not left", "bend", 900),
        make_train("overdue", "bend", -50),
        make_train("standing", "bend", 300, location_status="STOPPED_AT"),
        make_train("no track", "unmapped", 300),
        make_train("no plan", "extra", 300),
        make_train("no place", "bend", 300, location="C"),
    ]
    positions_df = train_map_positions(
        make_input_df(
            spark, "feed_snapshots", [snapshot(1, time_after_noon(0), trains)]
        ),
        make_input_df(spark, "raw_stops", stops),
        make_input_df(spark, "raw_stop_times", stop_time_rows),
        make_input_df(spark, "timetable_trips", scheduled_trips),
        make_input_df(spark, "shapes", shape_points * 2),
    )
    assert_rows_equal(
        positions_df.select("route_id", "method", "lat", "lon"),
        [
            ("quarter", "on_shape", 0.0, 0.005),
            ("three quarters", "on_shape", 0.005, 0.01),
            ("untimed", "on_shape", 0.0, 0.01),
            ("not left", "on_shape", 0.0, 0.0),
            ("overdue", "at_stop", 0.01, 0.01),
            ("standing", "at_stop", 0.01, 0.01),
            ("no track", "straight_line", 0.0025, 0.0025),
            ("no plan", "next_stop", 0.01, 0.01),
            ("no place", "unknown", None, None),
        ],
    )


@pytest.mark.parametrize("tables", ["system_dir", "messy_dir"])
def test_map_positions_have_one_row_per_current_train(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    locations_df = snapshots.train_locations(spark, data_dir)
    positions_df = snapshots.train_map_positions(spark, data_dir)
    consistent_df = positions_df.filter(
        F.isnull("lat") == (F.col("method") == "unknown")
    )
    assert_rows_equal(
        consistent_df.select(locations_df.columns), to_tuples(locations_df)
    )


def test_line_diagram_merges_express_short_and_branching_patterns(spark):
    diagram_df = build_line_diagram(spark, "ABCDE", "ABcDE", "AE", "DEFG", "ABXY", "ZA")
    assert_rows_equal(
        diagram_df.select(
            "position", "station_id", "branch", "junction_id", "n_trips", "n_ending"
        ),
        [
            (1, "Z", 3, "A", 1, 0),
            (2, "A", 0, None, 5, 1),
            (3, "B", 0, None, 3, 0),
            (4, "X", 2, "B", 1, 0),
            (5, "Y", 2, "B", 1, 1),
            (6, "C", 0, None, 2, 0),
            (7, "D", 0, None, 3, 0),
            (8, "E", 0, None, 4, 3),
            (9, "F", 1, "E", 1, 0),
            (10, "G", 1, "E", 1, 1),
        ],
    )


@pytest.mark.parametrize(
    ("patterns", "order"),
    [
        pytest.param(["ABCBDA", "Q"], "ABCDQ", id="loop"),
        pytest.param(["A?C", "?BC", "ABCD"], "ABCD", id="unknown stop"),
        pytest.param(["ABCD", "CDA", "CB"], "ABCD", id="circle"),
        pytest.param(["ABCDE", "AXZB", "XYZ"], "AXYZBCDE", id="branch of a branch"),
    ],
)
def test_line_diagram_station_order(spark, patterns, order):
    rows = build_line_diagram(spark, *patterns).orderBy("position").collect()
    assert "".join(row.station_id for row in rows) == order


def test_line_diagrams_preserve_route_pattern_order(spark, system_dir):
    rows = timetable.route_line_diagrams(spark, system_dir).collect()
    positions = {
        (row.route_id, row.direction_id, row.station_id): row.position for row in rows
    }
    assert len(positions) == len({row[:3] for row in rows}) == len(rows)

    parent_by_stop = {
        row["stop_id"]: row["parent_station"]
        for row in load_rows(system_dir, "raw_stops")
    }
    tables = read_tables(spark, system_dir, "raw_stop_times", "timetable_trips")
    for pattern in route_patterns(*tables).dropna().collect():
        stations = [
            parent_by_stop[stop_id] or stop_id
            for stop_id in pattern.stop_ids
            if stop_id in parent_by_stop
        ]
        # Skip stations that a loop visits twice, since each has only one diagram position.
        visited_once = [
            station_id for station_id in stations if stations.count(station_id) == 1
        ]
        diagram_positions = [
            positions[pattern.route_id, pattern.direction_id, station_id]
            for station_id in visited_once
        ]
        assert diagram_positions == sorted(diagram_positions)
    assert all(row.direction_id is not None for row in rows)
