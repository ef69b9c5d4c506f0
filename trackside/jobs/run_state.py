"""Maintain a table with the current state of each train run by upserting new snapshots.

The table is partitioned by service day, so a merge rewrites only the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.times import descending_time_key
from trackside.operators.flatten import flatten_trips
from trackside.schemas import DATE, INT, RUN_KEY, STRING, TIMESTAMP, build_schema
from trackside.sinks.tables import Table, partition_by_day
from trackside.sinks.warehouse import Warehouse
from trackside.workspace import cached

_STATE_SCHEMA = build_schema(
    first_seen=TIMESTAMP, updated_at=TIMESTAMP, location=STRING, num_stops_left=INT
)
RUN_STATE_SCHEMA = build_schema(
    build_schema(trip_id=STRING, start_date=DATE), _STATE_SCHEMA, change=STRING
)


def run_state_table(warehouse: Warehouse) -> Table:
    """Return the run state table. ``change`` is inserted, updated or unchanged since the initial build."""
    return warehouse.table(
        "run_state", RUN_STATE_SCHEMA, partition_by_day("start_date")
    )


def build_run_state(raw_trips: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the table from the full trip history."""
    states = _aggregate_run_states(raw_trips).withColumn("change", F.lit("unchanged"))
    run_state_table(warehouse).replace(states)


def merge_snapshots(snapshots: DataFrame, warehouse: Warehouse) -> None:
    """Upsert trips from timestamped snapshots. Idempotent; older data never overwrites newer state."""
    table = run_state_table(warehouse)
    table.recover()
    with cached(
        _aggregate_run_states(
            flatten_trips(snapshots.filter(all_not_null("last_generated")))
        )
    ) as incoming:
        affected_partitions = table.partitions_of(incoming)
        existing = table.rows(affected_partitions).withColumn(
            "stored", F.struct(*_STATE_SCHEMA.names)
        )
        has_changed = ~F.col("stored").eqNullSafe(F.struct(*_STATE_SCHEMA.names))
        change_type = (
            F.when(F.isnull("change"), "inserted")
            .when((F.col("change") == "unchanged") & has_changed, "updated")
            .otherwise(F.col("change"))
        )
        merged = (
            existing.unionByName(incoming, allowMissingColumns=True)
            .groupBy(*RUN_KEY)
            .agg(
                *_state_aggregates(),
                F.max("stored").alias("stored"),
                F.max("change").alias("change")
            )
            .withColumn("change", change_type)
        )
        table.rewrite_partitions(
            merged.select(*RUN_STATE_SCHEMA.names), affected_partitions
        )


def _aggregate_run_states(observations: DataFrame) -> DataFrame:
    runs = observations.filter(all_not_null(*RUN_KEY)).withColumn(
        "first_seen", F.col("updated_at")
    )
    return runs.groupBy(*RUN_KEY).agg(*_state_aggregates())


def _state_aggregates() -> list[Column]:
    """Return aggregates that keep the latest state, breaking ties by fewest stops left, then location."""
    latest_state = F.min(
        F.struct(
            descending_time_key("updated_at"),
            "num_stops_left",
            F.isnull("location"),
            "location",
        )
    )
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("updated_at").alias("updated_at"),
        latest_state["location"].alias("location"),
        latest_state["num_stops_left"].alias("num_stops_left"),
    ]
