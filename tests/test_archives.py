"""Test timetable archive parsing on handwritten edge cases and against a plain Python reference."""

import csv
import io
import itertools
import zipfile
import zlib
from collections import defaultdict
from datetime import datetime

import pytest

from tests.builders import archive, time_after_noon, make_input_df, load_rows, make_zip
from tests.comparing import assert_rows_equal, run_sql, to_tuples
from trackside.jobs.refresh import refresh_warehouse
from trackside.plans import archives as archive_plans
from trackside.plans import history, loads
from trackside.plans.catalog import get_equivalent_sql
from trackside.schemas import DOUBLE, GTFS_MEMBERS, INT, STRING
from trackside.sources.archive_folder import land_archives, scan_archives

STORED_MEMBERS = ("stops.txt", "stop_times.txt")


@pytest.fixture(params=["system_dir", "messy_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_valid_editions(data_dir: str, *members: str, typed: bool = True) -> list[dict]:
    """Return archives whose ``members`` are all readable, in fetch order, with parsed records."""

    def parse_value(text: str | None, data_type):
        convert = {INT: int, DOUBLE: float}.get(data_type, str) if typed else str
        try:
            return convert(text) if text else None
        except ValueError:
            return None

    def read_records(zip_file: zipfile.ZipFile, member: str) -> list[tuple]:
        buffer = io.StringIO(
            zip_file.read(member).decode("utf-8-sig").lstrip("\r\n"), newline=""
        )
        return [
            tuple(
                parse_value(row.get(field.name), field.dataType)
                for field in GTFS_MEMBERS[member]
            )
            for row in csv.DictReader(buffer)
        ]

    valid_editions = []
    for row in load_rows(data_dir, "timetable_archives"):
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(row["content"]))
            valid_editions.append(
                row | {member: read_records(zip_file, member) for member in members}
            )
        except (zipfile.BadZipFile, zlib.error, KeyError):
            continue
    return sorted(
        valid_editions, key=lambda row: (row["fetched_at"], row["archive_id"])
    )


def group_by_source(rows: list[dict]) -> dict[int, list[dict]]:
    sources = {row["source_id"] for row in rows}
    return {
        source: [row for row in rows if row["source_id"] == source]
        for source in sources
    }


def test_archives_round_trip_through_landing_folder(spark, tmp_path):
    rows = [
        archive(1, {"a": "b"}),
        archive(2, b""),
        archive(-30_000, b"x", source_id=-1),
    ]
    folder = str(tmp_path / "landing zone")
    land_archives(make_input_df(spark, "timetable_archives", rows), folder)
    assert_rows_equal(scan_archives(spark, folder), [row.values() for row in rows])


def test_scan_raises_if_folder_is_missing_or_has_no_archives(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        scan_archives(spark, str(tmp_path / "absent"))
    (tmp_path / "notes.txt").write_text("no archive")
    with pytest.raises(FileNotFoundError, match="holds no"):
        scan_archives(spark, str(tmp_path))


def test_loads_archives_with_arbitrary_names(warehouse, tmp_path):
    members = {"stops.txt": "stop_id\nA", "stop_times.txt": "trip_id\nt"}
    for folder, content in {"city rail 100%": make_zip(members), "broken": b""}.items():
        (tmp_path / "landed" / folder).mkdir(parents=True)
        (tmp_path / "landed" / folder / "timetable.zip").write_bytes(content)
    refresh_warehouse("unused", warehouse, ["timetables"], str(tmp_path / "landed"))
    assert_rows_equal(
        warehouse.timetable_table("raw_stops").rows().select("stop_id"), [("A",)]
    )
    rejected_df = warehouse.quarantine_table("rejected_archives").rows()
    assert_rows_equal(rejected_df.select("reason"), [("no readable ZIP directory",)])


def test_archive_members(spark, data_dir):
    expected = [
        (row["archive_id"], index, entry.filename, entry.file_size)
        for row in load_valid_editions(data_dir)
        for index, entry in enumerate(
            zipfile.ZipFile(io.BytesIO(row["content"])).infolist()
        )
    ]
    assert_rows_equal(archive_plans.archive_members(spark, data_dir), expected)


def test_archive_table_and_preview(spark, data_dir):
    expected = sorted(
        (row["archive_id"], index, *trip)
        for row in load_valid_editions(data_dir, "trips.txt")
        for index, trip in enumerate(row["trips.txt"])
    )
    assert_rows_equal(archive_plans.archive_table(spark, data_dir), expected)
    assert (
        to_tuples(archive_plans.first_timetable_trips(spark, data_dir)) == expected[:10]
    )


def test_archive_shape_stations(spark, data_dir):
    expected = [
        (row["archive_id"], *point, stop_id, name)
        for row in load_valid_editions(data_dir, *GTFS_MEMBERS)
        for point in row["shapes.txt"]
        for stop_id, name, lat, lon, location_type, _ in row["stops.txt"]
        if location_type == 1 and stop_id is not None and (lat, lon) == point[2:]
    ]
    assert_rows_equal(archive_plans.archive_shape_stations(spark, data_dir), expected)


def test_timetable_load(spark, data_dir):
    expected = []
    for row in load_valid_editions(data_dir, *STORED_MEMBERS):
        for index, stop in enumerate(row["stops.txt"]):
            expected.append(("raw_stops", row["archive_id"], index, *stop, *[None] * 4))
        for index, (trip_id, stop_id, *rest) in enumerate(row["stop_times.txt"]):
            row_key = ("raw_stop_times", row["archive_id"], index)
            expected.append((*row_key, stop_id, *[None] * 5, trip_id, *rest))
    assert_rows_equal(loads.timetable_load(spark, data_dir), expected)


def test_timetable_changes(spark, data_dir):
    def group_stop_times_by_trip(row: dict) -> dict[str, set]:
        stop_times_by_trip = defaultdict(set)
        for trip_id, *stop_time in row["stop_times.txt"]:
            stop_times_by_trip[trip_id].add(tuple(stop_time))
        return stop_times_by_trip

    expected = []
    for source, rows in group_by_source(
        load_valid_editions(data_dir, "stop_times.txt", typed=False)
    ).items():
        for old, new in itertools.pairwise(rows):
            old_trips = group_stop_times_by_trip(old)
            new_trips = group_stop_times_by_trip(new)
            for trip_id in {*old_trips, *new_trips} - {None}:
                old_times = old_trips[trip_id]
                new_times = new_trips[trip_id]
                change_type = (
                    "changed"
                    if old_times and new_times
                    else "added" if new_times else "removed"
                )
                ids = (new["archive_id"], trip_id, source, old["archive_id"])
                if old_times != new_times:
                    expected.append((*ids, change_type, len(old_times), len(new_times)))
    assert_rows_equal(archive_plans.timetable_changes(spark, data_dir), expected)


def expected_stop_history(data_dir: str) -> list[list]:
    expected = []
    for source, rows in group_by_source(
        load_valid_editions(data_dir, "stops.txt")
    ).items():
        current_versions = {}
        for row in rows:
            incoming_stops = {
                stop[0]: list(stop[1:4])
                for stop in row["stops.txt"]
                if stop[0] is not None
            }
            for stop_id in [
                key
                for key, version in current_versions.items()
                if version[3:6] != incoming_stops.get(key)
            ]:
                current_versions.pop(stop_id)[-1] = row["fetched_at"]
            for stop_id in incoming_stops.keys() - current_versions.keys():
                ids = (source, stop_id, row["archive_id"])
                current_versions[stop_id] = [
                    *ids,
                    *incoming_stops[stop_id],
                    row["fetched_at"],
                    None,
                ]
                expected.append(current_versions[stop_id])
    return expected


def test_stop_history(spark, data_dir):
    assert_rows_equal(
        loads.stop_history(spark, data_dir), expected_stop_history(data_dir)
    )


def test_historic_stop_names(spark, data_dir):
    intervals = defaultdict(list)
    for _, stop_id, _, name, _, _, valid_from, valid_to in expected_stop_history(
        data_dir
    ):
        if valid_from != valid_to:
            intervals[stop_id].append((valid_from, valid_to or datetime.max, name))
    actual = history.historic_stop_names(spark, data_dir).toArrow()
    sql = "SELECT updated_at, trip_id, start_date, route_id, location FROM raw_trips WHERE underway"
    assert_rows_equal(actual.select(range(5)), to_tuples(run_sql(sql, data_dir)))
    for time, *_, location, name, _ in to_tuples(actual):
        started = [
            (valid_to, stop_name)
            for valid_from, valid_to, stop_name in intervals[location]
            if valid_from <= time
        ]
        active_names = {stop_name for valid_to, stop_name in started if time < valid_to}
        latest_names = {
            stop_name
            for valid_to, stop_name in started
            if valid_to == max(end for end, _ in started)
        }
        assert name in (active_names - {None} or active_names or latest_names or {None})


def test_warehouse_refresh(spark, data_dir):
    stop_names = {
        stop[0]: stop[1]
        for row in load_valid_editions(data_dir, *STORED_MEMBERS)
        for stop in row["stops.txt"]
    }
    stop_names[None] = None
    trains = run_sql(
        f"""SELECT updated_at, trip_id, route_id, direction, location, location_status,
                   num_stops_left
            FROM ({get_equivalent_sql("live_ingest")}) WHERE underway""",
        data_dir,
    )
    expected = [(*train, stop_names.get(train[4])) for train in to_tuples(trains)]
    assert_rows_equal(loads.warehouse_refresh(spark, data_dir), expected)
