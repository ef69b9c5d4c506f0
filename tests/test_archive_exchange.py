"""Test importing raw timetable archives and exporting as-run timetables."""

import hashlib
import zipfile
from pathlib import Path

import pytest

from tests.builders import (
    DAY,
    time_after_noon,
    make_input_df,
    snapshot,
    station,
    make_trip,
    make_zip,
)
from tests.comparing import assert_rows_equal
from trackside.jobs import archive_import, as_run_export


def test_import_is_idempotent_and_reports_invalid_input(
    warehouse, tmp_path, crash_once
):
    members = {
        "agency.txt": 'id,fare,"a, b",id\r\n7,1.5,007\n\n-7,2,"",x,surplus\n7,,007\n',
        "notes.txt": "\N{BYTE ORDER MARK}only a header",
        "empty.txt": "",
        "stops.txt": "stop_id\nsound",
        "old/trips.txt": "trip_id\nt",
        "readme.md": "text",
    }
    # Deliberately corrupt stops.txt for this test.
    content = make_zip(members).replace(b"sound", b"noise")
    digest = hashlib.sha256(content).hexdigest()
    landing_dir = tmp_path / "landed"
    (landing_dir / "again").mkdir(parents=True)
    for name, data in {
        "metro.zip": content,
        "again/metro.zip": content,
        "none.zip": b"",
    }.items():
        (landing_dir / name).write_bytes(data)

    crash_once("imported_records", after=True)
    with pytest.raises(InterruptedError):
        archive_import.import_archives(str(landing_dir), warehouse)
    archive_import.import_archives(str(landing_dir), warehouse)
    files = set(Path(warehouse.path("imported_records")).rglob("*.parquet"))
    archive_import.import_archives(str(landing_dir), warehouse)
    assert set(Path(warehouse.path("imported_records")).rglob("*.parquet")) == files

    assert_rows_equal(
        archive_import.describe_imports(warehouse),
        [
            (digest, "agency.txt", 0, "id", "bigint", 3, 0, 2),
            (digest, "agency.txt", 1, "fare", "double", 3, 1, 2),
            (digest, "agency.txt", 2, "a, b", "string", 3, 1, 1),
            (digest, "agency.txt", 3, "id", "string", 3, 2, 1),
            (digest, "notes.txt", 0, "only a header", "string", 0, 0, 0),
        ],
    )
    agency_df = archive_import.read_imported_member(warehouse, digest, "agency.txt")
    assert_rows_equal(
        agency_df.select("row_index", "fare"), [(0, "1.5"), (1, "2"), (2, None)]
    )
    assert_rows_equal(
        archive_import.import_problems_table(warehouse).rows().select("reason"),
        [("damaged member stops.txt",), ("no header in member empty.txt",)] * 2
        + [("no readable ZIP directory",)],
    )


def test_export_writes_readable_archives_and_overwrites_on_rerun(spark, warehouse):
    def make_trip_fields(*stop_times: tuple) -> dict:
        rows = [
            (stop, *(None if t is None else time_after_noon(t) for t in offsets))
            for stop, *offsets in stop_times
        ]
        updates = [dict(zip(("stop_id", "arrival", "departure"), row)) for row in rows]
        return {"route_id": "R", "stop_time_updates": updates}

    def export_and_read(*snapshots: dict) -> dict[str, str]:
        snapshots_df = make_input_df(spark, "feed_snapshots", list(snapshots))
        as_run_export.export_as_run(snapshots_df, stops_df, warehouse)
        (archive_path,) = Path(warehouse.path(as_run_export.EXPORT_FOLDER)).iterdir()
        assert archive_path.name == "1_2026-01-02.zip"
        with zipfile.ZipFile(archive_path) as archive:
            return {name: archive.read(name).decode() for name in archive.namelist()}

    quoted_station = station("A", 1.5, 2.0) | {"stop_name": 'Elm, "North"'}
    stops_df = make_input_df(
        spark, "raw_stops", [quoted_station, *map(station, "BCDE")]
    )
    first_snapshot = snapshot(
        1,
        time_after_noon(0),
        [make_trip("t", **make_trip_fields(("A", 0, 9), ("B", 3, 3), ("?", 4, 4)))],
    )
    updated_fields = make_trip_fields(
        ("B", 5, 1), ("C", None, 6000), ("D", -721, 0), ("E", None, None)
    )
    second_snapshot = snapshot(
        2,
        time_after_noon(5),
        [
            make_trip("t", **updated_fields),
            make_trip("short", **make_trip_fields(("A", 1, 1))),
        ],
    )
    assert export_and_read(first_snapshot)["stop_times.txt"].count("\n") == 3

    members = export_and_read(first_snapshot, second_snapshot)
    assert members["trips.txt"] == "route_id,service_id,trip_id\nR,20260102,t\n"
    assert (
        members["calendar_dates.txt"]
        == "service_id,date,exception_type\n20260102,20260102,1\n"
    )
    assert members["stops.txt"].splitlines() == [
        "stop_id,stop_name,stop_lat,stop_lon",
        'A,"Elm, ""North""",1.5,2.0',
        "B,B Street,,",
        "C,C Street,,",
    ]
    assert_rows_equal(
        as_run_export.read_exported_stop_times(warehouse),
        [
            (1, DAY, "t", 1, "A", "12:00:00", "12:05:00"),
            (1, DAY, "t", 2, "B", "12:05:00", "12:05:00"),
            (1, DAY, "t", 3, "C", "112:00:00", "112:00:00"),
        ],
    )
    assert_rows_equal(
        as_run_export.export_drops_table(warehouse)
        .rows()
        .select("trip_id", "stop_id", "reason"),
        [
            ("t", "?", "unknown stop"),
            ("t", "D", "before the service day"),
            ("t", "E", "no arrival or departure"),
            ("short", None, "fewer than two calls"),
        ],
    )
