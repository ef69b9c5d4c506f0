"""The warehouse: a root directory with the raw tables, quarantine tables and each job's tables."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackside import schemas
from trackside.schemas import LONG, STRING, build_schema
from trackside.sinks.tables import (
    Partitioning,
    Table,
    partition_by_day,
    partition_by_window,
)
from trackside.workspace import cached, new_checkpoint_path

log = logging.getLogger(__name__)

LIVE_TABLES = ("raw_trips", "raw_stop_time_updates")

# Lineage columns for live rows: the source feed, null for imported history.
LIVE_LINEAGE = build_schema(system_id=LONG, feed_id=STRING)

# Lineage columns for timetable rows: the source archive and the row index in the CSV member.
TIMETABLE_LINEAGE = build_schema(schemas.ARCHIVE_VERSION, row_index=LONG)

# Schema of each quarantine table, excluding ``reason``. The first column is the record's key.
_QUARANTINE_SCHEMAS = {
    "rejected_archives": schemas.ARCHIVE_VERSION,
    "rejected_messages": schemas.FEED_MESSAGES,
    "rejected_snapshots": schemas.FEED_SNAPSHOTS,
}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under ``root``, which must be accessible from every executor."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared working directory."""
        return cls(spark, new_checkpoint_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), schema, partitioning)

    def live_table(self, name: str) -> Table:
        """``raw_trips`` or ``raw_stop_time_updates``, in five-minute partitions."""
        schema = build_schema(LIVE_LINEAGE, schemas.INPUT_TABLES[name])
        return self.table(name, schema, partition_by_window("updated_at"))

    def timetable_table(self, name: str) -> Table:
        """Return ``raw_stops`` or ``raw_stop_times``, which hold every loaded timetable version."""
        return self.table(
            name, build_schema(TIMETABLE_LINEAGE, schemas.INPUT_TABLES[name])
        )

    def quarantine_table(self, name: str) -> Table:
        """Return ``rejected_archives``, ``rejected_messages`` or ``rejected_snapshots``."""
        return self.table(
            name,
            build_schema(_QUARANTINE_SCHEMAS[name], reason=STRING),
            partition_by_day("fetched_at"),
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> None:
        """Deduplicate and upsert rejected records, and log the count for each ``reason``."""
        table = self.quarantine_table(name)
        key_columns = table.schema.names[:1]
        with cached(rejected_df.select(*table.schema.names)) as cached_df:
            reason_counts = sorted(cached_df.groupBy("reason").count().collect())
            if reason_counts:
                table.upsert(
                    cached_df.dropDuplicates(key_columns), key_columns, groups=cached_df
                )
        for reason, count in reason_counts:
            log.warning("%d rejected for %r; see %s", count, reason, table.path)
