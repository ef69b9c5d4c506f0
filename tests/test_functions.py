"""Edge-case tests for column expressions and schema helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from trackside.functions import feeds, geo, gtfs, times
from trackside.schemas import RAW_STOP_TIMES, conform_schema


def apply_column_function(spark, function, data_type: str, values) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            gtfs.trip_id_suffix,
            "string",
            {"a_b_c": "b_c", "abc": None, "a_": "", "_\n": "\n"},
        ),
        (
            gtfs.route_from_trip_id,
            "string",
            {
                "W_000600_6..S03R": "6",
                "W_000700_GS.N01R": "GS",
                "W_6..n": None,
                None: None,
            },
        ),
        (
            gtfs.clock_seconds,
            "string",
            {"0:00:01": 1, "25:10:00": 90600, "99:59:59": 359999}
            | dict.fromkeys(
                ["1:60:00", "1:00:60", "100:00:00", "1:00:00\n", "1:00", "", None]
            ),
        ),
        (
            gtfs.service_of_date,
            "date",
            {
                date(2026, 1, 2): "Weekday",
                date(2026, 1, 3): "Saturday",
                date(2026, 1, 4): "Sunday",
            },
        ),
        (
            times.window_key,
            "timestamp_ntz",
            {
                datetime(2026, 1, 1, 0, 4, 59, 999999): "2026-01-01-00:00",
                datetime(2026, 1, 1, 0, 5): "2026-01-01-00:05",
                datetime(2026, 3, 8, 2, 32): "2026-03-08-02:30",
                datetime(1969, 12, 31, 23, 59, 59, 500000): "1969-12-31-23:55",
                None: None,
            },
        ),
    ],
)
def test_scalar_function(spark, function, kind, cases):
    assert apply_column_function(spark, function, kind, cases) == list(cases.values())


def test_prediction_array_functions_use_element_position(spark):
    arrays = [None, [], ["a"], ["a", "a"], ["c", "a", "b"]]
    assert apply_column_function(spark, feeds.stops_left, "array<string>", arrays) == [
        0,
        0,
        1,
        2,
        3,
    ]
    endpoints = apply_column_function(
        spark, feeds.endpoint_updates, "array<string>", arrays
    )
    assert endpoints == [[], [], ["a"], ["a", "a"], ["c", "b"]]


def test_epoch_micros_round_trip_preserves_precision(spark):
    timestamps = [
        datetime(1, 1, 1, 0, 0, 0, 1),
        datetime(2026, 3, 8, 2, 30),
        datetime.max,
    ]

    def round_trip(col_name):
        return times.from_epoch_micros(times.epoch_micros(col_name))

    assert (
        apply_column_function(spark, round_trip, "timestamp_ntz", timestamps)
        == timestamps
    )


@pytest.mark.parametrize(
    "key",
    [
        "2026-01-01 00:05",
        "2026-1-1-0:05",
        "2026-01-01-00:03",
        "2025-12-31-23:55",
        "../x",
        "",
    ],
)
def test_parse_window_key_rejects_invalid_keys(key):
    with pytest.raises(ValueError, match="window key"):
        times.parse_window_key(key)


def test_window_range_is_half_open():
    keys = times.window_keys(datetime(2026, 1, 1, 23, 55), datetime(2026, 1, 2, 0, 5))
    assert keys == ["2026-01-01-23:55", "2026-01-02-00:00"]


def test_great_circle_distance(spark):
    pairs = [
        [46.0, 8.0, 46.0, 8.0],
        [0.0, 0.0, 0.0, 180.0],
        [0.0, 179.5, 0.0, -179.5],
        [None] * 4,
    ]

    def distance_metres(col_name):
        return geo.great_circle_metres(*(F.col(col_name)[i] for i in range(4)))

    expected = [0, pytest.approx(20_015_086.8), pytest.approx(111_194.93), None]
    assert (
        apply_column_function(spark, distance_metres, "array<double>", pairs)
        == expected
    )


def test_grid_cells_cover_all_points_within_radius(spark):
    pairs_df = (
        spark.range(200_000)
        .selectExpr("rand(1) * 180 - 90 AS lat", "rand(2) * 360 - 180 AS lon")
        .selectExpr(
            "*", "lat + randn(3) / 1500 AS lat2", "lon + randn(4) / 1000 AS lon2"
        )
        .filter(geo.great_circle_metres("lat", "lon", "lat2", "lon2") <= 100)
    )
    is_covered = F.array_contains(
        geo.grid_cells_within("lat", "lon", 100), geo.grid_cell("lat2", "lon2", 100)
    )
    n_covered, n_pairs = pairs_df.agg(F.count_if(is_covered), F.count("*")).first()
    assert n_covered == n_pairs > 100_000


def test_conform_schema(spark):
    rows = [("7", "x", 1), ("n/a", "y", 2)]
    input_df = spark.createDataFrame(rows, ["stop_sequence", "trip_id", "extra"])
    conformed_df = conform_schema(input_df, RAW_STOP_TIMES)
    assert conformed_df.schema == RAW_STOP_TIMES
    assert conformed_df.collect() == [
        ("x", None, None, None, 7),
        ("y", None, None, None, None),
    ]
