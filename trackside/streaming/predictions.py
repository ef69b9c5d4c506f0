"""Stream-stream join of stop predictions and trip observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions import all_not_null
from trackside.functions.times import seconds_between
from trackside.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    RAW_STOP_TIME_UPDATES,
    STOP_UPDATE,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackside.sinks.warehouse import Warehouse
from trackside.streaming.runner import AppendOnlyTable, start_stream

_OBSERVATION_SCHEMA = build_schema(
    updated_at=TIMESTAMP,
    trip_id=STRING,
    start_date=DATE,
    route_id=STRING,
    direction=STRING,
    has_delay_alert=BOOLEAN,
)
TRIP_PREDICTIONS = build_schema(
    _OBSERVATION_SCHEMA, STOP_UPDATE, seconds_to_arrival=DOUBLE
)


def trip_predictions_table(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the table of joined rows, each stored under the id of the batch that matched it."""
    return AppendOnlyTable(
        warehouse, "trip_predictions", TRIP_PREDICTIONS, "updated_at"
    )


def start_trip_predictions(
    raw_trips: DataFrame,
    updates: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
) -> StreamingQuery:
    """Join each prediction to every underway observation of its trip in the same snapshot.

    Either side may arrive first, with unbounded delay. Each joined row is written once, by the
    batch containing the later of its two input rows, and earlier output is never rewritten.
    """
    trips = raw_trips.filter("underway").select(
        *_OBSERVATION_SCHEMA.names, F.lit(True).alias("is_trip")
    )
    predictions = updates.select(
        *RAW_STOP_TIME_UPDATES.names, F.lit(False).alias("is_trip")
    )
    combined = trips.unionByName(predictions, allowMissingColumns=True).filter(
        all_not_null("trip_id")
    )
    state_table = AppendOnlyTable(
        warehouse, "streams/trip_predictions/journal", combined.schema, "updated_at"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state_table.add(batch, batch_id)
        all_rows = state_table.read(state_table.hours_of(batch))
        is_new = F.col("batch_id") == batch_id

        def join_trips_to_updates(
            trip_source: DataFrame, update_source: DataFrame
        ) -> DataFrame:
            left = trip_source.filter("is_trip").select(*_OBSERVATION_SCHEMA.names)
            right = update_source.filter("NOT is_trip").select(
                *RAW_STOP_TIME_UPDATES.names
            )
            return left.join(right, ["updated_at", "trip_id"])

        new_rows = all_rows.filter(is_new)
        old_rows = all_rows.filter(~is_new)
        joined = (
            join_trips_to_updates(new_rows, all_rows)
            .union(join_trips_to_updates(old_rows, new_rows))
            .withColumn("seconds_to_arrival", seconds_between("updated_at", "arrival"))
        )
        trip_predictions_table(warehouse).add(joined, batch_id)

    return start_stream(
        combined, write_batch, warehouse, "trip_predictions", continuous
    )
