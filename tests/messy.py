"""Generate small, random, synthetic test tables that are much dirtier than real data.

IDs and timestamps are drawn from small pools, so ties, duplicates and conflicts are common.
Nullable columns often contain nulls. Sequence numbers and timestamps are far enough apart to span
several ordering blocks, and some timestamps fall in the daylight-saving gap of the test session's
time zone.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

from tests.builders import format_gtfs_time, make_zip

STATIONS = [
    "X00",
    "007",
    "7",
    "a",
    "B",
    "Ä",
    "～",
    "\U0001f689",
    "C",
    "D",
    "E",
    "F",
    "",
]
PLATFORMS = [f"{station}N" for station in STATIONS[:8]]
CALL_STOP_IDS = [*PLATFORMS, "C", "D", "E", "nowhere"]
ROUTES = ["6", "A", "a", "GS"]
LIVE_TRIP_IDS = [
    *(f"0{n}0_{route}..N" for n in range(3) for route in ROUTES),
    "",
    "600_1..S",
]
SERVICES = ["Weekday", "Weekday", "Saturday", "Sunday"]
DATES = [date(2026, 1, 2), date(2026, 1, 2), date(2026, 1, 3), date(2026, 3, 8)]
BASE_TIMESTAMPS = [
    datetime(2025, 12, 31, 23, 45),
    datetime(2026, 1, 2, 14, 15),
    datetime(2026, 1, 3, 14, 15),
    datetime(2026, 3, 8, 1, 50),
]
COORDINATES = [
    (46.0, 8.0),
    (46.0004, 8.0),
    (46.0011, 8.0003),
    (0.0, 179.9997),
    (0.0, -179.9999),
]
COORDINATES += [
    (89.9998, 10.0),
    (89.9999, -150.0),
    (None, None),
    (46.0, None),
    (91.0, 8.0),
    (0.0, 0.0),
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        trips = self.planned_trips()
        stop_times = self.calls([*trips[2:], {"trip_id": "lost_1_6..N"}])
        observations = self.with_copies([self.observation() for _ in range(700)])
        return {
            "feed_snapshots": [self.snapshot(index) for index in range(160)],
            "feed_messages": [self.message(index) for index in range(40)],
            "timetable_archives": [self.archive(index) for index in range(24)],
            "raw_trips": observations,
            "raw_stop_time_updates": self.with_copies(self.updates(observations)),
            "raw_stops": self.stops(),
            "raw_stop_times": self.with_copies(stop_times),
            "timetable_trips": trips,
            "shapes": self.with_copies(self.shapes()),
            "transfers": self.with_copies([self.transfer() for _ in range(16)]),
        }

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 6)
        return self.sample(rows, len(rows))

    def time(self, polls: int = 7) -> datetime:
        offset = 300 * self.randrange(polls) + self.choice([0, 0, 0, 0, 299.5])
        return self.choice(BASE_TIMESTAMPS) + timedelta(seconds=offset)

    def around(self, time: datetime) -> datetime | None:
        return self.maybe(
            time + timedelta(seconds=self.choice([-60, 0, 0.25, 300, 600, 1500]))
        )

    def sequence_numbers(self, count: int) -> list[int]:
        return sorted(
            self.sample(self.choice([range(30), range(-99_000, 200_000)]), count)
        )

    def status(self, time: datetime) -> dict:
        return {
            "trip_id": self.pick(LIVE_TRIP_IDS),
            "start_date": self.pick(DATES),
            "route_id": self.pick(ROUTES),
            "direction": self.pick(["N", "S", "n"]),
            "location": self.pick([*PLATFORMS[:2], "nowhere"]),
            "location_status": self.pick(["STOPPED_AT", "IN_TRANSIT_TO"]),
            "headsign_text": self.pick(['"Ä" \U0001f689', "\n"]),
            "underway": self.maybe(self.random() < 0.85),
            "last_position_update": self.around(time),
            "current_stop_sequence_index": self.pick([-(2**31), 1, 2, 3]),
            "has_delay_alert": self.maybe(self.random() < 0.2),
        }

    def prediction(self, time: datetime) -> dict:
        times = {"arrival": self.around(time), "departure": self.around(time)}
        return {"stop_id": self.pick(CALL_STOP_IDS)} | times

    def observation(self) -> dict:
        time = self.time()
        return self.status(time) | {
            "updated_at": time,
            "num_stops_left": self.randrange(4),
        }

    def updates(self, observations: list[dict]) -> list[dict]:
        return [
            {key: row[key] for key in ("updated_at", "trip_id")}
            | self.prediction(row["updated_at"])
            for row in observations
            for _ in range(self.randrange(3))
        ]

    def listing(self, time: datetime) -> list | None:
        def generate_trip() -> dict:
            updates = [
                self.maybe(self.prediction(time), 0.03)
                for _ in range(self.randrange(6))
            ]
            return self.status(time) | {"stop_time_updates": self.maybe(updates)}

        return self.maybe(
            [self.maybe(generate_trip(), 0.03) for _ in range(self.randrange(9))]
        )

    def snapshot(self, index: int) -> dict:
        time = self.time(polls=9)
        return {
            "snapshot_id": index * 500_000,
            "system_id": self.choice([1, 1, -2]),
            "feed_id": self.pick(["A", "A", "1", "SIR", "sir"]),
            "last_generated": self.pick([time] * 12 + [datetime(1970, 1, 1)]),
            "fetched_at": datetime(2026, 3, 8, 1) + timedelta(seconds=100 * index),
            "trips": self.listing(time),
        }

    def message(self, index: int) -> dict:
        def maybe_corrupt(value):
            stringified = json.dumps(value) if isinstance(value, int) else value
            return self.choice([value, value, value, stringified, "n/a"])

        time = self.time()
        trips = [
            trip
            and {
                name: maybe_corrupt(value)
                for name, value in trip.items()
                if self.random() < 0.9
            }
            for trip in self.listing(time) or []
        ]
        trips += [{"Trip_Id": "other", "cars": {"trip_id": 8}}] * self.randrange(2)
        payload = {
            "trips": trips,
            "feed_id": self.pick("AB"),
            "last_generated": maybe_corrupt(time),
        }
        body = json.dumps(payload, default=lambda timestamp: timestamp.isoformat()[:19])
        body = self.pick(
            [body] * 12 + [body[:-1], f"{body} x", f"[{body}]", "", "<p>busy</p>"]
        )
        return {
            "message_id": index,
            "system_id": index % 2,
            "fetched_at": time,
            "body": body,
        }

    def stops(self) -> list[dict]:
        def make_stop(
            stop_id: str, location_type: int | None, parent: str | None
        ) -> dict:
            lat, lon = self.choice(COORDINATES)
            return {
                "stop_id": stop_id,
                "stop_name": self.pick([f" {stop_id}, Hall", "NA"]),
                "stop_lat": lat,
                "stop_lon": lon,
                "location_type": location_type,
                "parent_station": parent,
            }

        return [
            *(make_stop(station, 1, self.maybe("B", 0.9)) for station in STATIONS),
            *(
                make_stop(platform, self.pick([0]), self.maybe(platform[:-1]))
                for platform in PLATFORMS
            ),
            *(
                make_stop(f"area{n}", 4, f"area{n - 1}" if n else "X00")
                for n in range(6)
            ),
            make_stop("ring1", 2, "ring2"),
            make_stop("ring2", None, "ring1"),
            make_stop("orphan", 0, "gone"),
        ]

    def planned_trips(self) -> list[dict]:
        trip_ids = [
            f"{prefix}_{live_id}" for prefix in "UVWXY" for live_id in LIVE_TRIP_IDS
        ]
        return [
            {
                "trip_id": trip_id,
                "route_id": self.choice([*ROUTES, *ROUTES, f"rare{self.randrange(9)}"]),
                "service_id": self.choice(SERVICES),
                "direction_id": self.pick([0, 1]),
                "shape_id": self.pick(["s0", "s1", "missing"]),
            }
            for trip_id in [*trip_ids, "plain"]
        ]

    def calls(self, trips: list[dict]) -> list[dict]:
        def format_messy_time(seconds: int) -> str | None:
            malformed = [
                "--:--",
                "14:60:00",
                "114:00:00",
                "14:00:00\n",
                " 4:00:00",
                "١٤:00:00",
            ]
            return self.pick(
                [format_gtfs_time(seconds)] * 10 + ["9:00:00", self.choice(malformed)]
            )

        rows = []
        for trip in trips:
            seconds = self.choice([50_100, 50_400, 51_000, 52_200, 86_100])
            for stop_sequence in self.sequence_numbers(self.randint(1, 5)):
                arrival_seconds = seconds + self.choice([-60, 0, 120, 300, 300])
                seconds = arrival_seconds + self.choice([-60, 0, 0, 0, 60, 60])
                stop_time = {
                    "trip_id": trip["trip_id"],
                    "stop_id": self.choice(CALL_STOP_IDS),
                }
                times = {
                    "arrival_time": format_messy_time(arrival_seconds),
                    "departure_time": format_messy_time(seconds),
                }
                rows.append(stop_time | times | {"stop_sequence": stop_sequence})
        return rows

    def shapes(self) -> list[dict]:
        return [
            {"shape_id": f"s{shape}", "shape_pt_sequence": point_sequence}
            | dict(zip(("shape_pt_lat", "shape_pt_lon"), self.choice(COORDINATES)))
            for shape in range(3)
            for point_sequence in self.sequence_numbers(20)
        ]

    def transfer(self) -> dict:
        stop_ids = [*STATIONS, "X00N", "gone"]
        return {
            "from_stop_id": self.choice(stop_ids),
            "to_stop_id": self.choice(stop_ids),
            "transfer_type": self.pick([0, 2, 2, 3]),
            "min_transfer_time": self.pick([-5, 0, 120, 300]),
        }

    def archive(self, index: int) -> dict:
        # Use one of two fixed seeds so that some records are unchanged between timetable editions.
        generator = _MessyDataGenerator(self.randrange(2))
        trips = generator.planned_trips()[:6]
        tables = {
            "stops.txt": generator.stops(),
            "stop_times.txt": generator.calls(trips),
            "trips.txt": trips,
            "shapes.txt": generator.shapes(),
            "transfers.txt": [generator.transfer()],
            "old/stops.txt": generator.stops(),
        }
        members = [name for name in tables if self.random() < 0.95]
        content = make_zip({name: self.csv_text(tables[name]) for name in members})
        corrupt_variants = [b"", content[:-30], content.replace(b"Hall", b"Hell")]
        return {
            "archive_id": index,
            "source_id": self.randrange(3),
            "fetched_at": datetime(2025, 12, 11) + timedelta(days=self.randrange(8)),
            "content": self.choice([content] * 12 + corrupt_variants),
        }

    def csv_text(self, rows: list[dict]) -> str:
        columns = [name for name in [*rows[0], "remark"] if self.random() < 0.97]
        buffer = io.StringIO()
        buffer.write(self.choice(["", "\N{BYTE ORDER MARK}", "\n"]))
        writer = csv.DictWriter(
            buffer, self.sample(columns, len(columns)), extrasaction="ignore"
        )
        writer.writeheader()
        sample_fraction = self.choice([1, 1, 0.9, 0.9, 0.5, 0])
        for row in self.with_copies(rows):
            if self.random() < sample_fraction:
                writer.writerow(
                    row | self.choice([{}] * 9 + [{self.choice(columns): "n/a"}])
                )
        return buffer.getvalue()
