"""Small test cases with hand-calculated expected results."""

import pytest

from tests.builders import (
    DAY,
    time_after_noon,
    make_input_df,
    observation,
    shape,
    snapshot,
    station,
    stop_times,
    make_trip,
)
from tests.comparing import assert_rows_equal
from trackside.operators import punctuality
from trackside.operators.connections import transfer_connections
from trackside.operators.geometry import tag_shape_points
from trackside.operators.headways import excess_wait_time
from trackside.operators.runs import abandoned_runs

NOON = 12 * 3600


def planned(trip_id: str, service_id: str = "Weekday") -> dict:
    return {"trip_id": trip_id, "route_id": "R", "service_id": service_id}


@pytest.fixture
def line(spark):
    """Build live and timetable inputs for trains scheduled at A, B, C and D two minutes apart.

    Each train is specified by its scheduled minute at A and a list of
    ``(observed minute, stop ID, predicted minute)`` tuples.
    """

    def build(**trains: tuple[int, list[tuple]]):
        trips, updates, stop_time_rows = [], [], []
        for name, (start, predictions) in trains.items():
            stop_time_rows += stop_times(f"W_{name}", "ABCD", NOON + 60 * start, 120)
            for observed, stop_id, predicted in predictions:
                trips.append(observation(name, time_after_noon(observed)))
                ids = {"trip_id": name, "stop_id": stop_id}
                updates.append(
                    ids
                    | {
                        "updated_at": time_after_noon(observed),
                        "arrival": time_after_noon(predicted),
                    }
                )
        return (
            make_input_df(spark, "raw_trips", trips),
            make_input_df(spark, "raw_stop_time_updates", updates),
            make_input_df(
                spark, "timetable_trips", [planned(f"W_{name}") for name in trains]
            ),
            make_input_df(spark, "raw_stop_times", stop_time_rows),
        )

    return build


def test_deviation_and_punctuality_use_latest_prediction(line):
    tables = line(
        a=(0, [(0, "B", 9), (1, "B", 1.5), (1, "D", 10), (1, "D", 11), (1, "Z", 3)]),
        b=(10, [(10, "D", 22)]),
        c=(20, [(20, "C", 24)]),
    )
    assert_rows_equal(
        punctuality.schedule_deviation(*tables).drop("start_date", "route_id"),
        [
            ("a", "B", time_after_noon(2), time_after_noon(1.5), -30.0),
            ("a", "D", time_after_noon(6), time_after_noon(11), 300.0),
            ("b", "D", time_after_noon(16), time_after_noon(22), 360.0),
            ("c", "C", time_after_noon(24), time_after_noon(24), 0.0),
        ],
    )
    assert_rows_equal(
        punctuality.on_time_performance(*tables), [(DAY, "R", 2, 1, 330.0, 360.0)]
    )


def test_slow_leg_is_reported_as_hotspot(line):
    tables = line(
        # Observed at every stop; loses four minutes between B and C.
        a=(0, [(0, "A", 0), (2, "B", 2), (8, "C", 8), (10, "D", 10)]),
        # Not observed at B, so its two-minute delay is split across both legs. Never reaches D.
        b=(20, [(20, "A", 20), (26, "C", 26), (26, "D", 90)]),
    )
    assert_rows_equal(
        punctuality.lateness_hotspots(punctuality.lateness_profile(*tables)),
        [
            ("R", "B", 2, 0, 30.0, 60.0),
            ("R", "C", 2, 1, 150.0, 240.0),
            ("R", "D", 1, 0, 0.0, 0.0),
        ],
    )


def test_knock_on_delays_are_attributed_to_first_train_in_chain(line):
    tables = line(
        a=(0, [(0, "A", 0), (14, "B", 14), (16, "C", 16)]),
        # Train b is not observed at B, where it arrives between a and c.
        b=(3, [(3, "A", 8), (22, "C", 22)]),
        c=(6, [(9, "A", 9), (17, "B", 17), (24, "C", 24)]),
        # An hour later, d is delayed independently and e is on time.
        d=(60, [(60, "A", 60), (70, "B", 70)]),
        e=(70, [(70, "A", 70), (72, "B", 72)]),
    )
    chains = punctuality.knock_on_attribution(punctuality.lateness_profile(*tables))
    assert_rows_equal(
        chains.select(
            "trip_id", "onset_at", "leader_trip_id", "incident_trip_id", "chain_depth"
        ),
        [
            ("a", time_after_noon(14), None, "a", 0),
            ("b", time_after_noon(15), "a", "a", 1),
            ("c", time_after_noon(17), "b", "a", 2),
            ("d", time_after_noon(70), None, "d", 0),
        ],
    )


def test_predictions_are_scored_against_final_prediction_of_visit(spark):
    # The next day's visit ends with the train still an hour away, so it has no ground truth.
    times = [(0, 25), (0, 24), (10, 28), (15, 33), (28, 30), (1440, 1500), (1445, 1505)]
    visit = {"trip_id": "a", "stop_id": "P"}
    rows = [
        visit
        | {
            "updated_at": time_after_noon(observed),
            "arrival": time_after_noon(predicted),
        }
        for observed, predicted in times
    ]
    assert_rows_equal(
        punctuality.prediction_accuracy(
            make_input_df(spark, "raw_stop_time_updates", rows)
        ),
        [("P", 20, 1, 300.0, 300.0), ("P", 10, 2, -30.0, 150.0)],
    )


def test_connections_require_different_trip_with_same_service_id(spark):
    # Trains arrive at X at 0, 200 and 900. The transfer takes 100; others leave Y at 300 and 500.
    trip_specs = {
        "a": ("XY", 0),
        "b": ("X", 200),
        "c": ("X", 900),
        "d": ("Y", 300),
        "e": ("Y", 500),
    }
    stop_time_rows = [
        row
        for name, spec in trip_specs.items()
        for row in stop_times(name, *spec, step=150)
    ]
    transfers = [
        {"from_stop_id": "X", "to_stop_id": "Y", "min_transfer_time": t}
        for t in (100, 400)
    ]
    connections = transfer_connections(
        make_input_df(
            spark, "raw_stop_times", stop_time_rows + stop_times("s", "Y", 120)
        ),
        make_input_df(
            spark,
            "timetable_trips",
            [*map(planned, trip_specs), planned("s", "Sunday")],
        ),
        make_input_df(spark, "raw_stops", []),
        make_input_df(spark, "transfers", transfers),
    )
    assert_rows_equal(connections, [("Weekday", "X", "Y", 100, 3, 2, 100.0, 200)])


def test_shape_points_are_tagged_with_stations_on_exact_coordinate_match(spark):
    points = shape("s", [(1.0, 2.0), (1.000001, 2.0), (None, None), (3.0, 4.0)])
    stops = [station("A", 1.0, 2.0), station("B", 1.0, 2.0), station("C")]
    stops.append(station("platform", 3.0, 4.0) | {"location_type": 0})
    tagged_df = tag_shape_points(
        make_input_df(spark, "shapes", points), make_input_df(spark, "raw_stops", stops)
    )
    assert_rows_equal(
        tagged_df.select("shape_pt_sequence", "stop_id"),
        [(0, "A"), (0, "B"), (1, None), (2, "C"), (3, None)],
    )


def test_abandoned_runs_are_detected_from_latest_observation(spark):
    rows = [
        observation(name, time_after_noon(0), num_stops_left=9)
        for name in ("gone", "arrived", "later")
    ]
    rows += [
        observation("arrived", time_after_noon(5), underway=None),
        observation("later", time_after_noon(5), underway=None, num_stops_left=7),
        observation("never left", time_after_noon(0), underway=False, num_stops_left=9),
        observation("last of the recording", time_after_noon(10), num_stops_left=9),
    ]
    abandoned_df = abandoned_runs(
        make_input_df(spark, "raw_trips", rows), make_input_df(spark, "raw_stops", [])
    )
    assert_rows_equal(
        abandoned_df.select("trip_id", "last_seen", "num_stops_left"),
        [("gone", time_after_noon(0), 9), ("later", time_after_noon(5), 7)],
    )


def test_train_bunching_increases_excess_wait_time(spark):
    # Trains are due every ten minutes but arrive at 0, 2 and 20. The one due at 30 is out of range.
    trains = [
        make_trip(
            str(minute),
            route_id="R",
            stop_time_updates=[{"stop_id": "P", "arrival": time_after_noon(minute)}],
        )
        for minute in (0, 2, 20)
    ]
    stop_time_rows = [
        row for n in range(4) for row in stop_times(f"W_{n}", "P", NOON + 600 * n)
    ]
    excess_wait_df = excess_wait_time(
        make_input_df(
            spark, "feed_snapshots", [snapshot(1, time_after_noon(0), trains)]
        ),
        make_input_df(spark, "raw_stop_times", stop_time_rows * 2),
        make_input_df(spark, "timetable_trips", [planned(f"W_{n}") for n in range(4)]),
    )
    assert_rows_equal(excess_wait_df, [("R", "P", 3, 3, 492.0, 300.0, 192.0)])
