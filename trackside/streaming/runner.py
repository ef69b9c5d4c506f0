"""Helpers for starting streaming queries, and an append-only table for state shared across batches."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from trackside.functions.times import WINDOW_SECONDS
from trackside.schemas import LONG, build_schema
from trackside.session import default_settings
from trackside.sinks.tables import partition_by_hour
from trackside.sinks.warehouse import Warehouse

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    continuous: bool,
) -> StreamingQuery:
    """Stream new and updated rows of ``df`` to ``write_batch``, checkpointing in the warehouse.

    On restart Spark may replay the last batch with the same id, so ``write_batch`` must be
    idempotent.
    """
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"streams/{name}/checkpoint"))
        .foreachBatch(write_batch)
    )
    if continuous:
        writer = writer.trigger(processingTime=f"{WINDOW_SECONDS} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    with default_settings(df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start()


def start_upserts(
    df: DataFrame,
    upsert: Callable[[DataFrame], None],
    warehouse: Warehouse,
    name: str,
    continuous: bool,
) -> StreamingQuery:
    """Stage a stateful stream's updated rows and pass them to ``upsert``, which may reread them."""
    staging_table = warehouse.table(f"streams/{name}/last_changes", df.schema)

    def write_batch(changes: DataFrame, _: int) -> None:
        # Each action on the batch itself would rerun the stateful operator, without adaptive execution.
        staging_table.replace(changes)
        upsert(staging_table.read())

    return start_stream(df, write_batch, warehouse, name, continuous)


class AppendOnlyTable:
    """An append-only table for a stream, partitioned by the hour of ``time`` and by batch id.

    A replayed batch overwrites its own partitions, so each row is stored exactly once. Batch ids
    come from the stream's checkpoint, so a new checkpoint requires new tables.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, time: str
    ) -> None:
        self._columns = schema.names
        self._table = warehouse.table(
            name,
            build_schema(schema, batch_id=LONG),
            partition_by_hour(time, "batch_id"),
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        self._table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))

    def hours_of(self, df: DataFrame) -> list[str]:
        return self._table.partitions_of(df)

    def read(self, hours: Collection[str] | None = None) -> DataFrame:
        """Read the given hourly partitions (all by default), including the ``batch_id`` column."""
        return self._table.rows(hours)

    def rows(self, hours: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but return only the columns in the declared schema."""
        return self.read(hours).select(*self._columns)
