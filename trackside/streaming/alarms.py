"""Alarms for outages in live feeds.

The stream groups each feed's snapshot arrivals into sessions, split by an inactivity gap. An
outage is the gap after a session. A late arrival extends a session, merges two or starts a new
one, which shortens, retracts or splits the alarm covering its timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions import all_not_null
from trackside.functions.feeds import FEEDS, in_feeds
from trackside.functions.times import (
    TWO_POLLS_SECONDS,
    add_seconds,
    timestamp_lit,
    window_index,
)
from trackside.primitives.sessions import with_session
from trackside.schemas import BOOLEAN, FEED_KEY, TIMESTAMP, build_schema
from trackside.sinks.tables import Partitioning, Table, partition_by_day
from trackside.sinks.warehouse import LIVE_LINEAGE, Warehouse
from trackside.streaming.runner import start_stream

FEED_ALARMS = build_schema(
    LIVE_LINEAGE,
    last_heard_at=TIMESTAMP,
    raised_at=TIMESTAMP,
    cleared_at=TIMESTAMP,
    active=BOOLEAN,
)
_SESSIONS_SCHEMA = build_schema(
    LIVE_LINEAGE, first_seen=TIMESTAMP, last_seen=TIMESTAMP, cleared_at=TIMESTAMP
)

# Partition key for rows that have not been cleared yet. It sorts after every date key.
_OPEN_PARTITION = "open"


def feed_alarms_table(warehouse: Warehouse) -> Table:
    """Return the table with one row per outage. Ongoing ones are ``active`` with null ``cleared_at``."""
    return warehouse.table("feed_alarms", FEED_ALARMS, _partition_by_cleared_day())


def start_silent_feed_alarms(
    snapshots: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    silence_seconds: int = TWO_POLLS_SECONDS,
    grace_seconds: int = 60,
    feeds: Sequence[str] = FEEDS,
    heartbeats: DataFrame | None = None,
) -> StreamingQuery:
    """Raise an alarm when a feed has no data for over ``silence_seconds``; clear it on recovery.

    Outages are evaluated in event time, as of the latest ``fetched_at`` across all feeds minus
    ``grace_seconds``. The result is therefore independent of arrival order, batching and restarts.

    If all feeds stop at once, event time stops advancing. To handle this, pass ``heartbeats``:
    any stream with a current ``fetched_at``, such as one built from Spark's ``rate`` source.
    """
    sessions_table = warehouse.table(
        "streams/feed_alarms/spells", _SESSIONS_SCHEMA, _partition_by_cleared_day()
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        sessions_table.recover()
        min_event_time = batch.agg(F.min("first_seen")).first()[0]
        if min_event_time is None:
            return

        def get_affected_partitions() -> list[str]:
            """List partitions the batch can change. Outages cleared before it are unaffected."""
            return [
                key
                for key in sessions_table.partitions()
                if key >= min_event_time.date().isoformat()
            ]

        merged = _merge_sessions(
            batch, sessions_table.rows(get_affected_partitions()), silence_seconds
        )
        sessions_table.rewrite_partitions(merged, get_affected_partitions())

        max_event_time = (
            sessions_table.rows([_OPEN_PARTITION]).agg(F.max("last_seen")).first()[0]
        )
        as_of_time = add_seconds(timestamp_lit(max_event_time), -grace_seconds)
        alarms = (
            sessions_table.rows(get_affected_partitions())
            .withColumnRenamed("last_seen", "last_heard_at")
            .withColumn("raised_at", add_seconds("last_heard_at", silence_seconds))
            .withColumn("active", F.isnull("cleared_at"))
            .filter(
                all_not_null("feed_id")
                & (F.coalesce("cleared_at", as_of_time) > F.col("raised_at"))
            )
        )
        feed_alarms_table(warehouse).replace_partitions(
            alarms, get_affected_partitions()
        )

    events = snapshots.filter(in_feeds(feeds))
    if heartbeats is not None:
        events = events.unionByName(
            heartbeats.select("fetched_at"), allowMissingColumns=True
        )
    arrivals = events.selectExpr(
        *FEED_KEY, "fetched_at AS first_seen", "fetched_at AS last_seen"
    )
    return start_stream(arrivals, write_batch, warehouse, "feed_alarms", continuous)


def _partition_by_cleared_day() -> Partitioning:
    return Partitioning(
        "day_key",
        F.coalesce(partition_by_day("cleared_at").value, F.lit(_OPEN_PARTITION)),
    )


def _merge_sessions(
    arrivals: DataFrame, stored_sessions: DataFrame, silence_seconds: int
) -> DataFrame:
    bounds = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    # Pre-aggregate: arrivals in one tumbling window of the gap duration always share a session.
    fragments = arrivals.groupBy(
        *FEED_KEY, window_index("last_seen", silence_seconds)
    ).agg(*bounds)
    feed_window = Window.partitionBy(*FEED_KEY).orderBy("first_seen")
    return (
        fragments.select(*arrivals.columns)
        .unionByName(stored_sessions.drop("cleared_at"))
        .transform(with_session, FEED_KEY, silence_seconds)
        .groupBy(*FEED_KEY, "session")
        .agg(*bounds)
        .withColumn("cleared_at", F.lead("first_seen").over(feed_window))
    )
