"""Tests for batch job idempotency, crash recovery and invalid input handling."""

import shutil
from pathlib import Path

import pytest

from tests.builders import (
    archive,
    time_after_noon,
    make_input_df,
    observation,
    snapshot,
    make_trip,
    write_table,
)
from tests.comparing import assert_rows_equal, to_tuples
from trackside.jobs import run_state
from trackside.jobs.backfill import backfill, build_window_report
from trackside.jobs.compaction import (
    compact_windows,
    build_compaction_report,
    get_window_file_stats,
)
from trackside.jobs.json_ingest import ingest_messages, message_trips_table
from trackside.jobs.live_ingest import import_history, ingest_live, rerun_windows
from trackside.jobs.refresh import refresh_warehouse, get_underway_trains
from trackside.jobs.stop_history import merge_editions, stop_history_table
from trackside.sinks.warehouse import LIVE_TABLES


def make_timetable_archive(archive_id: int, stops_csv: str, **fields) -> dict:
    members = {
        "stops.txt": f"stop_id,stop_name\n{stops_csv}",
        "stop_times.txt": "trip_id\nt\n",
    }
    return archive(archive_id, members, **fields)


def stored_trip_ids(warehouse) -> list[str]:
    """Return each live table's single-letter trip IDs, sorted and concatenated."""
    return [
        "".join(
            sorted(row.trip_id for row in warehouse.live_table(name).read().collect())
        )
        for name in LIVE_TABLES
    ]


@pytest.fixture
def snapshots(spark):
    return lambda *rows: make_input_df(spark, "feed_snapshots", list(rows))


@pytest.fixture
def archives(spark):
    return lambda *rows: make_input_df(spark, "timetable_archives", list(rows))


def test_ingest_quarantines_each_invalid_snapshot_once(warehouse, snapshots):
    snapshots_df = snapshots(
        snapshot(1, time_after_noon(0), [make_trip("a", "x")]),
        snapshot(2, None, [make_trip("b")]),
        snapshot(3, time_after_noon(-100_000), [make_trip("c")]),
        snapshot(4, None, [make_trip("d")], feed_id="TEST"),
    )
    for _ in range(2):
        ingest_live(snapshots_df, warehouse)
    assert stored_trip_ids(warehouse) == ["a", "a"]
    assert_rows_equal(
        warehouse.quarantine_table("rejected_snapshots")
        .read()
        .select("trips.trip_id", "reason"),
        [(["b"], "no last_generated"), (["c"], "last_generated before first window")],
    )


def test_ingest_recovers_from_partial_write(warehouse, snapshots, crash_once):
    initial_rows = [
        snapshot(n, time_after_noon(5 * n), [make_trip(trip_id, "x")])
        for n, trip_id in enumerate("abc")
    ]
    ingest_live(snapshots(*initial_rows), warehouse)
    corrected_df = snapshots(
        snapshot(3, time_after_noon(0), [make_trip("d", "")]),
        snapshot(4, time_after_noon(5), []),
    )
    crash_once("raw_stop_time_updates")
    with pytest.raises(InterruptedError):
        ingest_live(corrected_df, warehouse)
    assert stored_trip_ids(warehouse) == ["cd", "abc"]
    ingest_live(corrected_df, warehouse)
    assert stored_trip_ids(warehouse) == ["cd", "c"]


def test_rerun_overwrites_single_window_or_range(warehouse, snapshots):
    initial_rows = [
        snapshot(n, time_after_noon(5 * n), [make_trip(trip_id, "x")])
        for n, trip_id in enumerate("abcd")
    ]
    ingest_live(snapshots(*initial_rows), warehouse)
    snapshots_df = snapshots(
        *(snapshot(n, time_after_noon(n), [make_trip("z", "xyz")]) for n in (0, 10, 15))
    )
    rerun_windows(snapshots_df, warehouse, "2026-01-02-12:00")
    assert stored_trip_ids(warehouse) == ["bcdz", "bcdzz"]
    rerun_windows(snapshots_df, warehouse, "2026-01-02-12:00", "2026-01-02-12:15")
    assert stored_trip_ids(warehouse) == ["dzz", "dzzzz"]


@pytest.mark.parametrize(
    "keys", [["noon"], ["2025-12-31-23:55"], ["2026-01-02-12:00", "2026-01-02-12:00"]]
)
def test_rerun_rejects_invalid_windows(warehouse, snapshots, keys):
    with pytest.raises(ValueError, match="window"):
        rerun_windows(snapshots(), warehouse, *keys)


@pytest.mark.parametrize(
    ("table", "skip", "redone"),
    [("raw_trips", 0, 2), ("raw_stop_time_updates", 1, 1), ("backfill_log", 3, 1)],
)
def test_backfill_resumes_after_crash(
    spark, warehouse, snapshots, crash_once, table, skip, redone
):
    trips_df = make_input_df(spark, "raw_trips", [observation("a", time_after_noon(0))])
    updates_df = make_input_df(
        spark,
        "raw_stop_time_updates",
        [{"updated_at": time_after_noon(5), "trip_id": "b"}],
    )
    import_history(trips_df, updates_df, warehouse)
    snapshots_df = snapshots(
        *(snapshot(n, time_after_noon(5 * n), [make_trip("z", "xy")]) for n in range(4))
    )

    crash_once(table, skip=skip)
    with pytest.raises(InterruptedError):
        backfill(snapshots_df, warehouse, windows_per_step=1)
    assert len(backfill(snapshots_df, warehouse)) == redone
    assert backfill(snapshots_df, warehouse) == []
    assert_rows_equal(
        build_window_report(warehouse),
        [
            ("2026-01-02-12:00", False, 1, 0),
            ("2026-01-02-12:05", False, 0, 1),
            ("2026-01-02-12:10", True, 1, 2),
            ("2026-01-02-12:15", True, 1, 2),
        ],
    )


@pytest.fixture
def fragmented(spark, warehouse):
    """Return a table with three window partitions of four identical files each."""
    table = warehouse.live_table("raw_trips")
    trips_df = make_input_df(
        spark,
        "raw_trips",
        [observation("a", time_after_noon(minutes)) for minutes in (0, 5, 10)],
    )
    for _ in range(4):
        table.append(trips_df.selectExpr("*", "1L AS system_id", "'A' AS feed_id"))
    return table


def test_compaction_skips_open_window_and_preserves_rows(fragmented):
    expected_rows = to_tuples(fragmented.read())
    open_window_files = fragmented.read(["2026-01-02-12:10"]).inputFiles()
    report_df = build_compaction_report(fragmented, compact_windows(fragmented))
    assert_rows_equal(
        report_df.drop("window_key"), [(True, 4, 4, 4, 1)] * 2 + [(False, 4, 4, 4, 4)]
    )
    assert_rows_equal(fragmented.read(), expected_rows)
    files_after = set(fragmented.read().inputFiles())
    assert files_after >= set(open_window_files)
    compact_windows(fragmented)
    assert set(fragmented.read().inputFiles()) == files_after


def test_large_window_is_compacted_into_multiple_files(spark, warehouse):
    table = warehouse.live_table("raw_trips")
    rows = [observation(str(i), time_after_noon(0)) for i in range(40)] + [
        observation("open", time_after_noon(5))
    ]
    trips_df = make_input_df(spark, "raw_trips", rows).withColumn(
        "window_key", table.partitioning.value
    )
    trips_df.write.option("maxRecordsPerFile", 1).parquet(
        table.path, partitionBy="window_key"
    )
    n_bytes = get_window_file_stats(table).orderBy("window_key").first().n_bytes
    stats_before = compact_windows(table, target_file_bytes=n_bytes // 8 + 1)
    closed_window = (
        build_compaction_report(table, stats_before).filter("closed").first()
    )
    assert (closed_window.n_rows, closed_window.files_before) == (40, 40)
    assert 1 < closed_window.files_after <= 8


def test_compaction_recovers_from_crash_without_data_loss(fragmented, crash_once):
    expected_rows = to_tuples(fragmented.read())
    crash_once("raw_trips", skip=1)
    with pytest.raises(InterruptedError):
        compact_windows(fragmented, windows_per_step=1)
    # Simulate the worst case: the old files are deleted but the new ones are not yet committed.
    shutil.rmtree(next(Path(fragmented.path).glob("window_key=*05")))
    compact_windows(fragmented)
    assert_rows_equal(fragmented.read(), expected_rows)
    assert_rows_equal(
        get_window_file_stats(fragmented).select("n_files"), [(1,), (1,), (4,)]
    )


def test_json_ingest_quarantines_rejected_bodies(spark, warehouse):
    # The truncated body is synthetic test data.
    valid_body = (
        '{"last_generated": "2026-01-02T12:00:00", "trips": [{"trip_id": "a"}]}'
    )
    bodies = [valid_body, valid_body[:-2]]
    rows = [
        {"message_id": n, "fetched_at": time_after_noon(0), "body": body}
        for n, body in enumerate(bodies)
    ]
    for _ in range(2):
        ingest_messages(make_input_df(spark, "feed_messages", rows), warehouse)
    assert_rows_equal(message_trips_table(warehouse).read().select("trip_id"), [("a",)])
    rejected_df = warehouse.quarantine_table("rejected_messages").read()
    assert_rows_equal(
        rejected_df.select("body", "reason"),
        [(bodies[1], "not a complete JSON object")],
    )


def test_run_state_merge_handles_out_of_order_snapshots(spark, warehouse, snapshots):
    history = [
        observation(trip_id, time_after_noon(minutes), location="P")
        for trip_id in "abc"
        for minutes in (0, 10)
    ]
    run_state.build_run_state(make_input_df(spark, "raw_trips", history), warehouse)
    newer_df = snapshots(
        snapshot(
            1,
            time_after_noon(15),
            [make_trip(trip_id, location="R") for trip_id in "ad"],
        )
    )
    older_df = snapshots(
        snapshot(
            2,
            time_after_noon(5),
            [make_trip(trip_id, location="Q") for trip_id in "abd"],
        ),
        snapshot(3, time_after_noon(-5), [make_trip("c", location="Q")]),
    )
    for batch_df in (newer_df, older_df, newer_df):
        run_state.merge_snapshots(batch_df, warehouse)
    assert_rows_equal(
        run_state.run_state_table(warehouse)
        .rows()
        .drop("start_date", "num_stops_left"),
        [
            ("a", time_after_noon(0), time_after_noon(15), "R", "updated"),
            ("b", time_after_noon(0), time_after_noon(10), "P", "unchanged"),
            ("c", time_after_noon(-5), time_after_noon(10), "P", "updated"),
            ("d", time_after_noon(5), time_after_noon(15), "R", "inserted"),
        ],
    )


def test_late_arriving_edition_splits_stop_validity_interval(
    warehouse, archives, crash_once
):
    def read_history():
        history_df = stop_history_table(warehouse).read()
        return history_df.selectExpr(
            "stop_id", "stop_name", "archive_id", "day(valid_to) - 2"
        )

    stops_csv = "A,Elm\nB,Oak"
    merge_editions(
        archives(
            make_timetable_archive(1, stops_csv),
            make_timetable_archive(3, stops_csv),
            archive(4, b""),
        ),
        warehouse,
    )
    assert_rows_equal(read_history(), [("A", "Elm", 1, None), ("B", "Oak", 1, None)])
    next_batch_df = archives(
        make_timetable_archive(2, "A,Ash"),
        make_timetable_archive(3, stops_csv),
        make_timetable_archive(5, ""),
    )
    listing_files = list(Path(warehouse.path("stop_listings")).rglob("*.parquet"))
    crash_once("stop_listings", after=True)
    with pytest.raises(InterruptedError):
        merge_editions(next_batch_df, warehouse)
    merge_editions(next_batch_df, warehouse)
    assert listing_files and all(file.exists() for file in listing_files)
    assert_rows_equal(
        read_history(),
        [("A", "Elm", 1, 2), ("A", "Ash", 2, 3), ("A", "Elm", 3, 5)]
        + [("B", "Oak", 1, 2), ("B", "Oak", 3, 5)],
    )


def test_refresh_restarts_after_failed_step(spark, warehouse, tmp_path, crash_once):
    write_table(
        tmp_path,
        "timetable_archives",
        [make_timetable_archive(1, "P,Old"), make_timetable_archive(2, "P,x\nP,New")],
    )
    write_table(
        tmp_path,
        "feed_snapshots",
        [snapshot(1, time_after_noon(0), [make_trip("a", "P", location="P")])],
    )
    crash_once("raw_stop_time_updates")
    with pytest.raises(InterruptedError):
        refresh_warehouse(str(tmp_path), warehouse)
    with pytest.raises(ValueError, match="raw_stop_time_updates is missing"):
        refresh_warehouse(str(tmp_path), warehouse, ["staging"])
    refresh_warehouse(str(tmp_path), warehouse, ["staging", "live"])
    assert_rows_equal(
        get_underway_trains(spark).select("trip_id", "stop_name"), [("a", "New")]
    )
    assert_rows_equal(
        spark.sql("SELECT stop_name FROM stg_stop_time_updates"), [("New",)]
    )


def test_refresh_rejects_unknown_step(warehouse):
    with pytest.raises(ValueError, match="unknown steps"):
        refresh_warehouse("anywhere", warehouse, ["everything"])
