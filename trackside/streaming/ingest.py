"""Streaming ingestion of snapshots into the two live tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.feeds import FEEDS
from trackside.operators.flatten import build_realtime_tables
from trackside.primitives.ordered import get_latest_rows
from trackside.schemas import FEED_KEY, LONG, TIMESTAMP, build_schema
from trackside.sinks.tables import partition_by_hour
from trackside.sinks.warehouse import LIVE_LINEAGE, Warehouse
from trackside.sources.snapshots import accepted_snapshots, rejected_snapshots
from trackside.streaming.runner import start_stream
from trackside.workspace import cached

_POLL_KEY = [*FEED_KEY, "updated_at"]
_INGESTED_SCHEMA = build_schema(LIVE_LINEAGE, updated_at=TIMESTAMP, snapshot_id=LONG)


def start_ingest(
    snapshots: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    feeds: Sequence[str] = FEEDS,
) -> StreamingQuery:
    """Ingest snapshots, deduplicating by feed and timestamp and keeping the highest snapshot id.

    Each batch upserts only its own feeds and timestamps, so late data leaves the other rows of a
    window intact. Ingested ids are tracked so that a stale duplicate cannot overwrite newer data.
    """
    ingested_table = warehouse.table(
        "ingested_snapshots", _INGESTED_SCHEMA, partition_by_hour("updated_at")
    )

    def write_batch(batch: DataFrame, _: int) -> None:
        warehouse.quarantine("rejected_snapshots", rejected_snapshots(batch, feeds))
        accepted = accepted_snapshots(batch, feeds).withColumnRenamed(
            "last_generated", "updated_at"
        )
        ingested_table.recover()
        stored = ingested_table.rows(ingested_table.partitions_of(accepted))
        latest_snapshots = (
            get_latest_rows(accepted, _POLL_KEY, "snapshot_id")
            .join(
                stored.withColumnRenamed("snapshot_id", "stored_id"), _POLL_KEY, "left"
            )
            .filter(
                F.isnull("stored_id") | (F.col("snapshot_id") >= F.col("stored_id"))
            )
        )
        with cached(latest_snapshots):
            for name, df in build_realtime_tables(
                latest_snapshots, keep=FEED_KEY
            ).items():
                warehouse.live_table(name).upsert(
                    df, _POLL_KEY, groups=latest_snapshots
                )
            ingested_table.upsert(latest_snapshots, _POLL_KEY)

    return start_stream(snapshots, write_batch, warehouse, "ingest", continuous)
