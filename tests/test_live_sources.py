"""Tests for reading and flattening live snapshots."""

import json
from datetime import date, datetime

import pytest

from tests.builders import time_after_noon, make_input_df, snapshot, station, make_trip
from tests.comparing import assert_rows_equal, to_tuples
from trackside.jobs.json_ingest import ingest_messages, message_trips_table
from trackside.operators.current import train_locations
from trackside.operators.feed_health import feed_schema_drift
from trackside.operators.flatten import build_realtime_tables, trip_summary
from trackside.operators.staging import named_stop_updates, staging_views
from trackside.schemas import INPUT_TABLES
from trackside.sources.messages import conform_messages, parse_messages
from trackside.sources.snapshots import scan_snapshots, union_feeds


def make_messages_df(spark, *bodies):
    rows = [
        {"message_id": n, "system_id": 1, "body": body} for n, body in enumerate(bodies)
    ]
    return make_input_df(spark, "feed_messages", rows)


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_scan_returns_only_configured_feeds(spark, tmp_path, file_format):
    expected_rows = [
        snapshot(1, datetime(2026, 3, 8, 2, 30), [make_trip("t", "ab")]),
        snapshot(2, None, None),
    ]
    snapshots_df = make_input_df(
        spark,
        "feed_snapshots",
        [*expected_rows, snapshot(3, time_after_noon(0), [], feed_id="A ")],
    )
    snapshots_df.write.save(str(tmp_path / "landed"), file_format)
    scanned_df = scan_snapshots(
        spark, str(tmp_path / "landed"), file_format=file_format
    )
    assert_rows_equal(
        scanned_df, to_tuples(make_input_df(spark, "feed_snapshots", expected_rows))
    )


def test_union_feeds_preserves_duplicates(spark):
    feed_df = make_input_df(
        spark, "feed_snapshots", [snapshot(1, time_after_noon(0), [])]
    )
    assert_rows_equal(
        union_feeds(feed_df, feed_df.select(feed_df.columns[::-1])),
        to_tuples(feed_df) * 2,
    )


def test_trip_summary(spark):
    trip = make_trip("t", "ab", route_id="1", direction="N")
    summary_df = trip_summary(
        make_input_df(
            spark, "feed_snapshots", [snapshot(7, time_after_noon(0), [trip])]
        )
    )
    assert_rows_equal(summary_df, [(7, 0, "1", "N", 2)])


def test_live_tables_keep_every_trip_with_at_most_two_predictions(spark):
    trips = [
        make_trip("none", None),
        make_trip("one", "a"),
        make_trip("twice", "aa"),
        make_trip("many", "cab"),
    ]
    tables = build_realtime_tables(
        make_input_df(spark, "feed_snapshots", [snapshot(1, time_after_noon(0), trips)])
    )
    assert all(
        df.dtypes == make_input_df(spark, name, []).dtypes
        for name, df in tables.items()
    )
    assert_rows_equal(
        tables["raw_trips"].select("trip_id", "num_stops_left"),
        [("none", 0), ("one", 1), ("twice", 2), ("many", 3)],
    )
    assert_rows_equal(
        tables["raw_stop_time_updates"].select("trip_id", "stop_id"),
        [("one", "a"), ("twice", "a"), ("twice", "a"), ("many", "c"), ("many", "b")],
    )


def test_train_locations_use_latest_snapshot_per_feed(spark):
    snapshots = [
        snapshot(1, time_after_noon(0), [make_trip("finished", location="P")]),
        snapshot(2, time_after_noon(5), []),
        snapshot(
            3, time_after_noon(1), [make_trip("superseded", location="P")], feed_id="G"
        ),
        snapshot(
            4,
            time_after_noon(1),
            [make_trip("named", location="P"), make_trip("lost", location="?")],
            feed_id="G",
        ),
        snapshot(
            5, time_after_noon(1), [make_trip("waiting", underway=None)], feed_id="L"
        ),
    ]
    locations_df = train_locations(
        make_input_df(spark, "feed_snapshots", snapshots),
        make_input_df(spark, "raw_stops", [station("P")]),
    )
    assert_rows_equal(
        locations_df.select("trip_id", "stop_name"),
        [("named", "P Street"), ("lost", None)],
    )


def test_named_stop_updates_filters_by_location_type(spark):
    stops_df = make_input_df(spark, "raw_stops", [station("S"), {"stop_id": "P"}])
    updates_df = make_input_df(
        spark, "raw_stop_time_updates", [{"stop_id": stop_id} for stop_id in "SP?"]
    )
    assert_rows_equal(
        named_stop_updates(updates_df, stops_df, location_type=0).select("stop_id"),
        [("P",)],
    )


def test_staging_reports_missing_columns_and_tables(spark):
    tables = {
        name: make_input_df(spark, name, [])
        for name in INPUT_TABLES
        if name.startswith("raw_")
    }
    with pytest.raises(ValueError, match="raw_trips lacks the columns underway"):
        staging_views(tables | {"raw_trips": tables["raw_trips"].drop("underway")})
    del tables["raw_stops"]
    with pytest.raises(ValueError, match="raw_stops is missing"):
        staging_views(tables)


def test_invalid_messages_are_rejected_with_reason(spark):
    valid_body = '{"last_generated": "2026-01-03T18:12:44"}'
    # These malformed bodies are synthetic test data.
    malformed_bodies = [
        valid_body[:-1],
        valid_body + "x",
        valid_body + "]",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        "null",
        "<html>",
    ]
    malformed_bodies += [
        valid_body.replace('"', "'"),
        f'{valid_body},"end"',
        f'{valid_body},"end"] <html>',
    ]
    bad_timestamp_bodies = [
        "{}",
        valid_body.replace("01-03", "02-30"),
        valid_body.replace("T18:12:44", ""),
        valid_body.upper(),
    ]
    expected_reasons = dict.fromkeys(malformed_bodies, "not a complete JSON object")
    expected_reasons |= dict.fromkeys(bad_timestamp_bodies, "no valid last_generated")
    expected_reasons |= {
        f"\n {valid_body} ": None,
        "": "empty body",
        None: "empty body",
    }
    parsed_df = parse_messages(make_messages_df(spark, *expected_reasons))
    assert dict(to_tuples(parsed_df.select("body", "reason"))) == expected_reasons


def test_duplicate_json_key_keeps_message_and_uses_last_value(spark, warehouse):
    trip_json = '{"trip_id": null, "trip_id": "b", "x": {"k": 1, "k": 1}}'
    messages_df = make_messages_df(
        spark, f'{{"last_generated": "2026-01-03T18:12:44", "trips": [{trip_json}]}}'
    )
    ingest_messages(messages_df, warehouse)
    assert_rows_equal(message_trips_table(warehouse).rows().select("trip_id"), [("b",)])
    drift_df = feed_schema_drift(messages_df).select("field", "n_present", "n_strings")
    assert_rows_equal(drift_df, [("trip_id", 1, 1), ("x", 1, 0)])


def test_type_mismatch_nulls_field_without_dropping_trip(spark):
    fields = ("trip_id", "start_date", "underway", "current_stop_sequence_index")
    values = [
        ("é", "2026-01-03", "true", "12"),
        ("null", "2026-01", "yes", 1.5),
        ({"a": 1}, 20260103, 1, 2**31),
    ]
    trips = [dict(zip(fields, row), stop_time_updates=[1, None, {}]) for row in values]
    trips += [None, 7, {"TRIP_ID": "other", "stop_time_updates": "n/a"}]
    body = json.dumps({"trips": trips, "last_generated": "2026-03-08T02:30:00"})
    conformed_df = conform_messages(make_messages_df(spark, body))
    assert_rows_equal(
        conformed_df.select("updated_at").distinct(), [(datetime(2026, 3, 8, 2, 30),)]
    )
    assert_rows_equal(
        conformed_df.select("trip_position", *fields, "num_stops_left"),
        [
            (0, "é", date(2026, 1, 3), True, 12, 3),
            (1, "null", None, None, None, 3),
            (2, None, None, None, None, 3),
            *((position, None, None, None, None, 0) for position in (3, 4, 5)),
        ],
    )
