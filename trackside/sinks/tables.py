"""Plain Parquet tables, written with Spark's overwrite modes so that writes are safe to retry.

A table supports one writer at a time. Only partition values are ever collected to the driver, and
each partitioning bounds their number by the calendar or by a fixed bucket count.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from trackside.files import Folder
from trackside.functions.times import HOUR_SECONDS, parse_window_key, window_key
from trackside.primitives.joins import skew_safe_join
from trackside.schemas import BINARY, LONG, STRING, build_schema
from trackside.session import default_settings

# Optional input column: within a partition, rows with the same value are written to the same file.
FILE_SLOT = "file_slot"

_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TimestampType(), length=LONG, content=BINARY
)
_PENDING_FILE = "pending.json"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Creating a file has a fixed overhead, so even small writes are spread across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


@dataclass(frozen=True)
class Partitioning:
    """A string partition column and the expression that computes it, which must never be null.

    ``then_by`` lists table columns to sub-partition by.
    """

    name: str
    value: Column
    then_by: Sequence[str] = ()


def partition_by_window(time_column: str) -> Partitioning:
    return Partitioning("window_key", window_key(time_column))


def partition_by_hour(time_column: str, *then_by: str) -> Partitioning:
    return Partitioning("hour_key", window_key(time_column, HOUR_SECONDS), then_by)


def partition_by_day(time_column: str) -> Partitioning:
    return Partitioning("day_key", F.col(time_column).cast("date").cast("string"))


def partition_by_bucket(numeric_column: str, n_buckets: int) -> Partitioning:
    return Partitioning(
        "bucket", F.pmod(numeric_column, F.lit(n_buckets)).cast("string")
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table stored at ``path`` with the given ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning | None = None

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table with its partition column. The result is empty if nothing was written yet.

        If ``partitions`` is given, only those directories are listed and read.
        """
        return self._scan("parquet", self.schema, partitions)

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but return only the columns in ``schema``."""
        return self.read(partitions).select(*self.schema.names)

    def files(self) -> DataFrame:
        """List the ``path``, ``length`` and partition of each data file without opening it."""
        return self._scan("binaryFile", _BINARY_FILE_SCHEMA, self.partitions()).drop(
            "content"
        )

    def partitions(self) -> list[str]:
        """Return the sorted values of the existing partitions."""
        prefix = f"{self.partitioning.name}="
        names = Folder(self.spark, self.path).names()
        return sorted(
            unquote(name[len(prefix) :]) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of the rows in ``df``."""
        return sorted(
            key for (key,) in df.select(self.partitioning.value).distinct().collect()
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self.recover()
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[str] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others in ``partitions``."""
        self.recover()
        self._overwrite(df, partitions)

    def rewrite_partitions(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Like ``replace_partitions``, for data derived from the partitions being overwritten.

        Spark drops a partition before it moves the new files in, so a crash in between would lose
        the only copy. The data is therefore staged first, so ``recover`` can complete the write.
        Call ``recover`` before reading the rows to rewrite.
        """
        staging = self._staging()
        rewrite_id = uuid.uuid4().hex
        df.write.parquet(f"{self._staging_path}/{rewrite_id}")
        staging.write_text(
            _PENDING_FILE,
            json.dumps({"rows": rewrite_id, "partitions": list(partitions)}),
        )
        self.recover()
        staging.remove(rewrite_id)

    def recover(self) -> None:
        """Commit the pending staged rewrite, if there is one."""
        staging = self._staging()
        manifest_json = (
            staging.read_text(_PENDING_FILE) if staging.exists(_PENDING_FILE) else ""
        )
        # A truncated manifest means the rewrite failed before it modified the table.
        if manifest_json.endswith("}"):
            manifest = json.loads(manifest_json)
            staged_df = self.spark.read.parquet(
                f"{self._staging_path}/{manifest['rows']}"
            )
            self._overwrite(staged_df, manifest["partitions"])
            staging.write_text(_PENDING_FILE, "")

    def upsert(
        self, df: DataFrame, keys: Sequence[str], groups: DataFrame | None = None
    ) -> None:
        """Insert ``df``, replacing all existing rows that match it on ``keys``.

        To delete a group, pass all groups to replace in ``groups``, including the columns that the
        partitioning needs. A key must not be null, and must always map to the same partition.
        """
        self.recover()
        groups = df if groups is None else groups
        partitions = self.partitions_of(groups)
        if self._existing(partitions):
            upsert_keys_df = groups.select(*keys).distinct()
            unchanged_df = skew_safe_join(
                self.rows(partitions), upsert_keys_df, keys, "left_anti"
            )
            self.rewrite_partitions(
                unchanged_df.unionByName(df.select(*unchanged_df.columns)), partitions
            )
        elif partitions:
            self._overwrite(df, partitions)

    def _scan(
        self,
        file_format: str,
        data_schema: StructType,
        partitions: Collection[str] | None,
    ) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            paths = [
                f"{self.path}/{self._folder_name(key)}"
                for key in self._existing(partitions)
            ]
        schema = self._with_partition_column(data_schema)
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        # By default Spark launches one listing task per partition directory.
        listing_parallelism = str(2 * self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark, {_LISTING_PARALLELISM_SETTING: listing_parallelism}
        ):
            return self.spark.read.load(paths, file_format, schema, basePath=self.path)

    def _overwrite(self, df: DataFrame, partitions: Collection[str]) -> None:
        stale_partitions = set(self._existing(partitions))
        if stale_partitions:
            stale_partitions -= set(self.partitions_of(df))
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        for key in sorted(stale_partitions):
            empty_df = self.rows(partitions=[])
            empty_df.write.parquet(
                f"{self.path}/{self._folder_name(key)}", mode="overwrite"
            )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        partition_columns = []
        if self.partitioning:
            partition_name = self.partitioning.name
            partition_columns = [partition_name, *self.partitioning.then_by]
            df = df.withColumn(partition_name, self.partitioning.value)
            if FILE_SLOT in df.columns:
                # An explicit partition count stops adaptive execution from coalescing the slots.
                n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                df = df.repartition(n_tasks, partition_name, FILE_SLOT)
            else:
                # Rebalancing gives a small partition one file, and splits a skewed one among tasks.
                df = df.hint("rebalance", partition_name)
        writer = df.to(self._with_partition_column(self.schema)).write.options(
            **options
        )
        with default_settings(
            df.sparkSession, _WRITE_SETTINGS if partition_columns else {}
        ):
            writer.parquet(self.path, mode, partition_columns)

    def _with_partition_column(self, schema: StructType) -> StructType:
        return (
            build_schema(schema, **{self.partitioning.name: STRING})
            if self.partitioning
            else schema
        )

    def _existing(self, partitions: Collection[str]) -> list[str]:
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )

    def _folder_name(self, key: str) -> str:
        return f"{self.partitioning.name}={quote(key)}"

    @property
    def _staging_path(self) -> str:
        return f"{self.path}.staging"

    def _staging(self) -> Folder:
        return Folder(self.spark, self._staging_path)


def replace_table(df: DataFrame, path: str) -> Table:
    """Write ``df`` as an unpartitioned table, overwriting any existing data."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table


def replace_window(df: DataFrame, table: Table, key: str) -> None:
    """Overwrite one five-minute window with ``df``. Raise if any row is outside that window."""
    parse_window_key(key)
    if not df.filter(~table.partitioning.value.eqNullSafe(key)).isEmpty():
        raise ValueError(f"some rows do not belong in window {key}")
    table.replace_partitions(df, [key])
