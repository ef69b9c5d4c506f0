"""Maintain daily sketches of the trips at each stop, which can be merged to count any date range."""

from pyspark.sql import DataFrame

from trackside.operators.sketches import daily_trip_sketches
from trackside.schemas import BINARY, DATE, LONG, STRING, build_schema
from trackside.sinks.tables import Table, partition_by_day
from trackside.sinks.warehouse import Warehouse

TRIP_SKETCHES_SCHEMA = build_schema(
    stop_id=STRING, day=DATE, n_rows=LONG, sketch=BINARY
)


def trip_sketches_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "trip_sketches", TRIP_SKETCHES_SCHEMA, partition_by_day("day")
    )


def update_trip_sketches(updates: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the sketches for each day in ``updates``, which must contain complete days."""
    trip_sketches_table(warehouse).replace_partitions(daily_trip_sketches(updates))
