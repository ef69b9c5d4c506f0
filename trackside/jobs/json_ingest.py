"""Ingest raw JSON snapshots and conform them to the declared trip schema."""

from pyspark.sql import DataFrame

from trackside.functions import all_not_null
from trackside.schemas import INT, LONG, RAW_TRIPS, STRING, build_schema
from trackside.sinks.tables import Table, partition_by_day
from trackside.sinks.warehouse import Warehouse
from trackside.sources.messages import conform_messages
from trackside.workspace import cached

MESSAGE_TRIPS_SCHEMA = build_schema(
    build_schema(message_id=LONG, trip_position=INT, feed_id=STRING), RAW_TRIPS
)


def message_trips_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "message_trips", MESSAGE_TRIPS_SCHEMA, partition_by_day("updated_at")
    )


def ingest_messages(messages: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite ``message_trips`` with the trips in ``messages``, regardless of feed or timestamp.

    A message that is not a complete JSON object or lacks a valid timestamp is quarantined with its body.
    """
    with cached(conform_messages(messages)) as conformed:
        warehouse.quarantine(
            "rejected_messages", conformed.filter(all_not_null("reason"))
        )
        message_trips_table(warehouse).replace(
            conformed.filter(~all_not_null("reason"))
        )
