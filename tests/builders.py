"""Builders for small test input tables. Rows are dicts, and omitted columns default to null."""

import io
import uuid
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.schemas import INPUT_TABLES

DAY = date(2026, 1, 2)


def time_after_noon(minutes: float, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from noon on ``DAY``, which is a Friday."""
    return datetime(2026, 1, 2, 12) + timedelta(minutes=minutes, seconds=seconds)


def format_gtfs_time(seconds: int) -> str:
    return f"{seconds // 3600:02}:{seconds // 60 % 60:02}:{seconds % 60:02}"


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(name, rows), INPUT_TABLES[name])


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def load_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_trip(trip_id: str | None, stops: str | None = "", **fields) -> dict:
    """Build a feed entry for an underway trip, with a stop time update per letter of ``stops``."""
    updates = None if stops is None else [{"stop_id": stop} for stop in stops]
    defaults = {
        "trip_id": trip_id,
        "start_date": DAY,
        "underway": True,
        "stop_time_updates": updates,
    }
    return defaults | fields


def snapshot(
    snapshot_id: int, time: datetime | None, trips: list | None, **fields
) -> dict:
    header = {
        "snapshot_id": snapshot_id,
        "system_id": 1,
        "feed_id": "A",
        "last_generated": time,
    }
    return header | {"fetched_at": time or time_after_noon(0), "trips": trips} | fields


def observation(trip_id: str | None, time: datetime, **fields) -> dict:
    """Build a ``raw_trips`` row for an underway train."""
    trip_fields = {"trip_id": trip_id, "start_date": DAY, "route_id": "R"}
    return (
        trip_fields
        | {"updated_at": time, "underway": True, "num_stops_left": 1}
        | fields
    )


def stop_times(
    trip_id: str, stops: str | list[str], start: int = 0, step: int = 60
) -> list[dict]:
    """Build stop time rows for a trip that visits ``stops`` in order, ``step`` seconds apart."""
    return [
        {
            "trip_id": trip_id,
            "stop_id": stop_id,
            "arrival_time": format_gtfs_time(start + index * step),
            "departure_time": format_gtfs_time(start + index * step),
            "stop_sequence": 10 * index,
        }
        for index, stop_id in enumerate(stops)
    ]


def station(stop_id: str, lat: float | None = None, lon: float | None = None) -> dict:
    stop_fields = {"stop_id": stop_id, "stop_name": f"{stop_id} Street"}
    return stop_fields | {"stop_lat": lat, "stop_lon": lon, "location_type": 1}


def shape(shape_id: str, points: list[tuple]) -> list[dict]:
    return [
        {
            "shape_id": shape_id,
            "shape_pt_sequence": index,
            "shape_pt_lat": lat,
            "shape_pt_lon": lon,
        }
        for index, (lat, lon) in enumerate(points)
    ]


def make_zip(members: dict[str, str]) -> bytes:
    """Build an uncompressed ZIP, so that tests can corrupt a member by replacing its text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, text in members.items():
            zip_file.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def archive(archive_id: int, content: bytes | dict[str, str], **fields) -> dict:
    """Build an archive row for source 1, fetched ``archive_id`` days after noon on ``DAY``."""
    content = make_zip(content) if isinstance(content, dict) else content
    header = {
        "archive_id": archive_id,
        "source_id": 1,
        "fetched_at": time_after_noon(1440 * archive_id),
    }
    return header | {"content": content} | fields


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
