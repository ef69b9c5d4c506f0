"""Tumbling and sliding window aggregates, recomputed when late trip observations arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackside.functions import all_not_null
from trackside.functions.times import WINDOW_SECONDS, add_seconds, window_start
from trackside.operators.services import service_measures
from trackside.operators.stops import with_station
from trackside.schemas import DOUBLE, LONG, RAW_TRIPS, STRING, TIMESTAMP, build_schema
from trackside.sinks.tables import Table, partition_by_hour
from trackside.sinks.warehouse import Warehouse
from trackside.streaming.runner import AppendOnlyTable, start_stream
from trackside.workspace import cached

SERVICE_FEATURES = build_schema(
    window_start=TIMESTAMP,
    route_id=STRING,
    n_trips=LONG,
    n_underway=LONG,
    n_alerts=LONG,
    total_stops_left=LONG,
)

_STATION_COUNTS_SCHEMA = build_schema(
    window_start=TIMESTAMP, station_id=STRING, n_rows=LONG, n_alerts=LONG
)
STATION_ALERTS = build_schema(_STATION_COUNTS_SCHEMA, alert_share=DOUBLE)


def service_features_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "service_features", SERVICE_FEATURES, partition_by_hour("window_start")
    )


def start_service_features(
    raw_trips: DataFrame, warehouse: Warehouse, continuous: bool = False
) -> StreamingQuery:
    """Maintain per-route features over five-minute tumbling windows, dropping exact duplicate rows."""
    state_table = AppendOnlyTable(
        warehouse, "streams/service_features/journal", RAW_TRIPS, "updated_at"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state_table.add(batch, batch_id)
        window_start_col = window_start("updated_at").alias("window_start")
        with cached(batch.select(window_start_col).distinct()) as affected_windows:
            # The affected windows are safe to broadcast: their count is bounded by the time range.
            features = (
                state_table.rows(
                    state_table.hours_of(affected_windows.toDF("updated_at"))
                )
                .select("*", window_start_col)
                .join(F.broadcast(affected_windows), "window_start", "left_semi")
                .distinct()
                .groupBy("window_start", "route_id")
                .agg(*service_measures())
            )
            service_features_table(warehouse).upsert(
                features, ["window_start"], groups=affected_windows
            )

    observations = raw_trips.select(*RAW_TRIPS.names)
    return start_stream(
        observations, write_batch, warehouse, "service_features", continuous
    )


def station_alerts_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "station_alerts", STATION_ALERTS, partition_by_hour("window_start")
    )


def start_station_alerts(
    raw_trips: DataFrame,
    raw_stops: DataFrame,
    warehouse: Warehouse,
    continuous: bool = False,
    n_slides: int = 3,
) -> StreamingQuery:
    """Track stations with delay alerts over sliding windows of ``n_slides`` five-minute intervals.

    Rows are pre-aggregated by station and five-minute interval; each sliding window sums these counts.
    """
    state_table = AppendOnlyTable(
        warehouse,
        "streams/station_alerts/journal",
        _STATION_COUNTS_SCHEMA,
        "window_start",
    )
    table = station_alerts_table(warehouse)

    def explode_windows(df: DataFrame, min_offset: int, max_offset: int) -> DataFrame:
        """Replicate each row, shifting its window by ``min_offset`` through ``max_offset`` slides."""
        exploded = df.withColumn(
            "slides", F.explode(F.sequence(F.lit(min_offset), F.lit(max_offset)))
        )
        shifted_start = add_seconds("window_start", F.col("slides") * WINDOW_SECONDS)
        return exploded.withColumn("window_start", shifted_start)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = (
            with_station(batch, raw_stops, "location")
            .groupBy(window_start("updated_at").alias("window_start"), "station_id")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if("has_delay_alert").alias("n_alerts"),
            )
        )
        with cached(counts):
            state_table.add(counts, batch_id)
            window_starts = counts.select("window_start").distinct()
            affected_windows = explode_windows(window_starts, 1 - n_slides, 0)
            overlapping_hours = state_table.hours_of(
                explode_windows(window_starts, 1 - n_slides, n_slides - 1)
            )
            # The affected windows are safe to broadcast: their count is bounded by the time range.
            alerts = (
                explode_windows(state_table.rows(overlapping_hours), 1 - n_slides, 0)
                .join(F.broadcast(affected_windows), "window_start", "left_semi")
                .groupBy("window_start", "station_id")
                .agg(
                    F.sum("n_rows").alias("n_rows"), F.sum("n_alerts").alias("n_alerts")
                )
                .filter(F.col("n_alerts") > 0)
                .withColumn("alert_share", F.col("n_alerts") / F.col("n_rows"))
            )
            table.upsert(alerts, ["window_start"], groups=affected_windows)

    located_trips = raw_trips.filter(F.col("underway") & all_not_null("location"))
    observations = located_trips.select("updated_at", "location", "has_delay_alert")
    return start_stream(
        observations, write_batch, warehouse, "station_alerts", continuous
    )
