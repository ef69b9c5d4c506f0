"""Run progress tracking and sessionization over the stream of trip observations."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions import is_true, all_not_null
from trackside.functions.times import (
    TWO_POLLS_SECONDS,
    WINDOW_KEY_FORMAT,
    seconds_between,
    window_index,
)
from trackside.primitives.joins import skew_safe_join
from trackside.primitives.sessions import with_session
from trackside.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    RUN_KEY,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackside.sinks.tables import Table, partition_by_day, partition_by_hour
from trackside.sinks.warehouse import Warehouse
from trackside.streaming.runner import start_stream
from trackside.workspace import cached

RUN_PROGRESS = build_schema(
    trip_id=STRING,
    start_date=DATE,
    furthest_index=INT,
    location=STRING,
    reached_at=TIMESTAMP,
    last_seen=TIMESTAMP,
    waiting_seconds=DOUBLE,
    stalled=BOOLEAN,
)

TRIP_SESSIONS = build_schema(
    trip_id=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    n_rows=LONG,
    n_alerts=LONG,
    min_stops_left=INT,
)


def run_progress_table(warehouse: Warehouse) -> Table:
    return warehouse.table("run_progress", RUN_PROGRESS, partition_by_day("start_date"))


def start_stalled_trains(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    stalled_seconds: float = TWO_POLLS_SECONDS,
) -> StreamingQuery:
    """Track each run's furthest stop and flag runs that have not advanced for ``stalled_seconds``.

    Each batch is merged only with the stored rows for its own runs, so finished runs add no cost.
    All aggregates are minima or maxima, so the merge is idempotent and order-independent.
    """
    table = run_progress_table(warehouse)
    index_desc = -F.col("furthest_index").cast("long")
    furthest_stop = F.min(F.struct(index_desc, F.isnull("location"), "location"))

    def write_batch(batch: DataFrame, _: int) -> None:
        table.recover()
        with cached(batch.select(*RUN_KEY).distinct()) as run_keys:
            stored = table.rows(table.partitions_of(run_keys)).select(*batch.columns)
            progress = (
                batch.union(skew_safe_join(stored, run_keys, RUN_KEY, "left_semi"))
                .groupBy(*RUN_KEY)
                .agg(
                    F.max("furthest_index").alias("furthest_index"),
                    furthest_stop["location"].alias("location"),
                    F.min(F.struct(index_desc, "reached_at"))["reached_at"].alias(
                        "reached_at"
                    ),
                    F.max("last_seen").alias("last_seen"),
                )
                .withColumn(
                    "waiting_seconds", seconds_between("reached_at", "last_seen")
                )
                .withColumn("stalled", F.col("waiting_seconds") >= stalled_seconds)
            )
            table.upsert(progress, RUN_KEY, groups=run_keys)

    observations = raw_trips.filter(
        F.col("underway") & all_not_null(*RUN_KEY, "current_stop_sequence_index")
    ).selectExpr(
        *RUN_KEY,
        "current_stop_sequence_index AS furthest_index",
        "location",
        "updated_at AS reached_at",
        "updated_at AS last_seen",
    )
    return start_stream(
        observations, write_batch, warehouse, "run_progress", continuous
    )


def trip_sessions_table(warehouse: Warehouse) -> Table:
    """Return the sessions table, partitioned by end hour. ``batch_id`` is the last batch to write a row."""
    return warehouse.table(
        "trip_sessions",
        build_schema(TRIP_SESSIONS, batch_id=LONG),
        partition_by_hour("last_seen"),
    )


def start_trip_sessions(
    raw_trips: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Sessionize underway observations by trip id, splitting on gaps longer than ``gap_seconds``.

    Each batch is merged with the stored sessions for its trip ids that end recently enough to be
    affected, so a late row can extend a session or merge two. Only the hourly partitions containing
    changed sessions are rewritten.
    """
    table = trip_sessions_table(warehouse)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.recover()
        min_event_time = batch.agg(F.min("last_seen")).first()[0]
        if min_event_time is None:
            return
        first_hour = (min_event_time - timedelta(seconds=gap_seconds)).replace(minute=0)
        hours = [
            key
            for key in table.partitions()
            if key >= f"{first_hour:{WINDOW_KEY_FORMAT}}"
        ]
        stored = table.rows(hours)
        # Counts are additive, so skip a replayed batch that was already written to avoid double counting.
        if not stored.filter(F.col("batch_id") == batch_id).isEmpty():
            return
        with cached(
            _get_affected_session_fragments(batch, stored, gap_seconds)
        ) as fragments:
            merged = fragments.groupBy("trip_id", "session").agg(*_session_aggregates())
            key = ["trip_id", "last_seen"]
            changed_keys = (
                fragments.filter(all_not_null("batch_id"))
                .select(key)
                .union(merged.select(key))
            )
            table.upsert(
                merged.withColumn("batch_id", F.lit(batch_id)), key, groups=changed_keys
            )

    single_row_sessions = raw_trips.filter(
        F.col("underway") & all_not_null("trip_id")
    ).select(
        "trip_id",
        F.col("updated_at").alias("first_seen"),
        F.col("updated_at").alias("last_seen"),
        F.lit(1).alias("n_rows"),
        is_true("has_delay_alert").cast("int").alias("n_alerts"),
        F.col("num_stops_left").alias("min_stops_left"),
    )
    return start_stream(
        single_row_sessions, write_batch, warehouse, "trip_sessions", continuous
    )


def _get_affected_session_fragments(
    batch: DataFrame, stored: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the new and stored fragments of each ``session`` that has rows in the batch."""
    # Pre-aggregate: rows in one tumbling window of the gap duration always share a session.
    fragments = batch.groupBy("trip_id", window_index("last_seen", gap_seconds)).agg(
        *_session_aggregates()
    )
    candidate_sessions = skew_safe_join(
        stored, batch.select("trip_id").distinct(), "trip_id", "left_semi"
    )
    has_new_rows = F.bool_or(F.isnull("batch_id")).over(
        Window.partitionBy("trip_id", "session")
    )
    return (
        fragments.select(*TRIP_SESSIONS.names)
        .unionByName(candidate_sessions, allowMissingColumns=True)
        .transform(with_session, ["trip_id"], gap_seconds)
        .withColumn("touched", has_new_rows)
        .filter("touched")
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_alerts").alias("n_alerts"),
        F.min("min_stops_left").alias("min_stops_left"),
    ]
