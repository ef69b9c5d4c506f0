"""Tests that streams match batch results regardless of input order, batching or failures."""

import random
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    DAY,
    archive,
    time_after_noon,
    load_rows,
    observation,
    snapshot,
    make_trip,
    write_table,
)
from tests.comparing import assert_rows_equal
from trackside.plans.catalog import get_equivalent_sql
from trackside.sources.tables import read_table, read_tables, stream_table
from trackside.streaming import alarms, ingest, locations, predictions, runs

N_INPUT_BATCHES = 3


@pytest.fixture
def land(spark, tmp_path, warehouse):
    """Write rows to the input tables, then run a stream until all available data is processed."""

    def run(start_query, *lookups, **tables) -> None:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        streams = [stream_table(spark, str(tmp_path), name, 1) for name in tables]
        start_query(*streams, *lookups, warehouse).awaitTermination()

    return run


@pytest.fixture
def land_badly(spark, messy_dir, land, crash_once):
    """Stream the messy tables in out-of-order batches, crashing after the second is written."""

    def run(start_query, stream_tables, lookup_tables, crashing_table: str) -> None:
        shuffled_rows = {name: load_rows(messy_dir, name) for name in stream_tables}
        for rows in shuffled_rows.values():
            random.Random(0).shuffle(rows)
        process_batch = partial(
            land, start_query, *read_tables(spark, messy_dir, *lookup_tables)
        )
        first_batch, second_batch, third_batch = (
            {
                name: rows[batch_index::N_INPUT_BATCHES]
                for name, rows in shuffled_rows.items()
            }
            for batch_index in range(N_INPUT_BATCHES)
        )
        process_batch(**first_batch)
        crash_once(crashing_table, after=True)
        with pytest.raises(StreamingQueryException, match="crash made up"):
            process_batch(**second_batch)
        process_batch(**third_batch)

    return run


def test_late_snapshot_does_not_restore_removed_trains(
    spark, warehouse, empty_dir, land
):
    def ingest_and_get_trip_ids(*snapshots) -> set[str]:
        stops = read_table(spark, empty_dir, "raw_stops")
        land(locations.start_train_locations, stops, feed_snapshots=list(snapshots))
        return {
            row.trip_id
            for row in locations.train_locations_table(warehouse).read().collect()
        }

    assert ingest_and_get_trip_ids(
        snapshot(1, time_after_noon(0), [make_trip("a"), make_trip("b")])
    ) == {"a", "b"}
    assert ingest_and_get_trip_ids(snapshot(2, time_after_noon(10), None)) == set()
    assert (
        ingest_and_get_trip_ids(snapshot(3, time_after_noon(5), [make_trip("a")]))
        == set()
    )


def test_late_row_merges_sessions_across_midnight(warehouse, land):
    def ingest_and_get_sessions(*times):
        land(
            runs.start_trip_sessions,
            raw_trips=[observation("a", time) for time in times],
        )
        sessions_df = runs.trip_sessions_table(warehouse).read()
        return sessions_df.select("first_seen", "last_seen", "n_rows")

    before_midnight = time_after_noon(680)
    after_midnight = time_after_noon(740)
    after_gap = time_after_noon(770, seconds=1)
    assert (
        ingest_and_get_sessions(before_midnight, after_midnight, after_gap).count() == 3
    )
    assert_rows_equal(
        ingest_and_get_sessions(time_after_noon(710)),
        [(before_midnight, after_midnight, 3), (after_gap, after_gap, 1)],
    )


@pytest.mark.parametrize(
    ("start", "result"),
    [
        (runs.start_trip_sessions, runs.trip_sessions_table),
        (runs.start_stalled_trains, runs.run_progress_table),
    ],
)
def test_late_row_rewrites_only_its_own_partition(warehouse, land, start, result):
    def make_observation(day: int, minutes: int) -> dict:
        run_fields = {
            "start_date": DAY + timedelta(days=day),
            "current_stop_sequence_index": 1,
        }
        return observation("a", time_after_noon(1440 * day + minutes), **run_fields)

    def list_data_files() -> set[Path]:
        return set(Path(result(warehouse).path).rglob("*.parquet"))

    land(start, raw_trips=[make_observation(day, 0) for day in range(4)])
    files_before = list_data_files()
    land(start, raw_trips=[make_observation(0, 20)])
    assert (len(files_before), len(files_before & list_data_files())) == (4, 3)
    stored_df = result(warehouse).rows().select("last_seen")
    assert_rows_equal(
        stored_df, [(time_after_noon(minutes),) for minutes in (20, 1440, 2880, 4320)]
    )
    assert not list(Path(warehouse.root).glob("streams/*/checkpoint/state"))


def test_alarm_is_raised_during_feed_outage_and_cleared_on_recovery(warehouse, land):
    def ingest_and_get_alarms(**minutes_by_feed):
        snapshots = [
            snapshot(0, time_after_noon(time), [], feed_id=feed)
            for feed, time in minutes_by_feed.items()
        ]
        land(alarms.start_silent_feed_alarms, feed_snapshots=snapshots)
        return alarms.feed_alarms_table(warehouse).rows().drop("system_id")

    assert_rows_equal(ingest_and_get_alarms(A=0, G=0), [])
    assert_rows_equal(ingest_and_get_alarms(G=10), [])
    assert_rows_equal(
        ingest_and_get_alarms(G=15),
        [("A", time_after_noon(0), time_after_noon(10), None, True)],
    )
    assert_rows_equal(
        ingest_and_get_alarms(A=20, G=20),
        [("A", time_after_noon(0), time_after_noon(10), time_after_noon(20), False)],
    )


def test_late_snapshot_splits_or_retracts_alarm(warehouse, land):
    def ingest_and_get_outages(*minutes):
        snapshots = [snapshot(0, time_after_noon(time), []) for time in minutes]
        land(alarms.start_silent_feed_alarms, feed_snapshots=snapshots)
        return (
            alarms.feed_alarms_table(warehouse)
            .rows()
            .select("last_heard_at", "cleared_at")
        )

    assert_rows_equal(
        ingest_and_get_outages(0, 3000), [(time_after_noon(0), time_after_noon(3000))]
    )
    assert_rows_equal(
        ingest_and_get_outages(20),
        [
            (time_after_noon(0), time_after_noon(20)),
            (time_after_noon(20), time_after_noon(3000)),
        ],
    )
    assert_rows_equal(
        ingest_and_get_outages(10), [(time_after_noon(20), time_after_noon(3000))]
    )


def test_heartbeats_raise_alarms_when_all_feeds_are_silent(warehouse, land):
    def start_query(snapshots, heartbeats, warehouse):
        return alarms.start_silent_feed_alarms(
            snapshots, warehouse, heartbeats=heartbeats
        )

    heartbeat_rows = [{"fetched_at": time_after_noon(minutes)} for minutes in (0, 30)]
    land(
        start_query,
        feed_snapshots=[snapshot(0, time_after_noon(0), [])],
        feed_messages=heartbeat_rows,
    )
    assert_rows_equal(
        alarms.feed_alarms_table(warehouse).rows(),
        [(1, "A", time_after_noon(0), time_after_noon(10), None, True)],
    )


def test_continuous_stream_keeps_running(spark, warehouse, empty_dir):
    snapshots = stream_table(spark, empty_dir, "feed_snapshots")
    query = ingest.start_ingest(snapshots, warehouse, continuous=True)
    try:
        while query.lastProgress is None:
            assert not query.awaitTermination(1)
        assert query.isActive
    finally:
        query.stop()
