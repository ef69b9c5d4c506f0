"""An append-only table for immutable inputs, such as the records of an archive."""

import uuid
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.primitives.joins import skew_safe_join
from trackside.schemas import STRING, build_schema
from trackside.sinks.tables import Table


class WriteOnceTable:
    """Wraps ``table`` so that rows are appended by ``key``, singly or in bulk, and never rewritten.

    A load appends its rows and then commits their keys to a ledger. Only committed rows are
    visible, so a load that fails at any point exposes no partial data and is safe to retry.
    """

    def __init__(self, table: Table, key: str) -> None:
        self._key, self._columns = key, table.schema.names
        self._table = replace(table, schema=build_schema(table.schema, load_id=STRING))
        ledger_schema = build_schema(
            **{key: table.schema[key].dataType}, load_id=STRING
        )
        self._ledger = Table(table.spark, f"{table.path}.ledger", ledger_schema)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key has not been loaded yet."""
        return skew_safe_join(df, self._ledger.rows(), self._key, "left_anti")

    def add(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Append ``df`` and commit the keys in ``keys_df``, which must not be loaded yet.

        ``df`` must contain all rows for those keys. A key may have no rows.
        """
        load_id = F.lit(uuid.uuid4().hex)
        self._table.append(df.withColumn("load_id", load_id))
        self._ledger.append(
            keys_df.select(self._key).distinct().withColumn("load_id", load_id)
        )

    def rows(self, partitions: Collection[str] | None = None) -> DataFrame:
        stored_df = self._table.rows(partitions)
        join_keys = [self._key, "load_id"]
        return skew_safe_join(
            stored_df, self._ledger.rows(), join_keys, "left_semi"
        ).select(self._columns)
