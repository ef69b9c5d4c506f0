"""Forecasting, clustering and anomaly detection. Forecasts log holdout and baseline errors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackside.models import anomalies, arrivals, routes
from trackside.models.stop_clusters import cluster_stops
from trackside.sinks.warehouse import LIVE_TABLES
from trackside.sources.tables import read_table, read_tables

TRAIN_UNTIL = datetime(2026, 1, 3)


def arrival_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict a corrected terminus arrival time for each observation after the training period."""
    tables = read_tables(spark, data_dir, *LIVE_TABLES)
    return arrivals.forecast_arrivals(*tables, train_until).predictions


def alert_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the probability that each route has an alert 15 minutes ahead."""
    return routes.forecast_alerts(
        read_table(spark, data_dir, "raw_trips"), train_until
    ).predictions


def service_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Predict the number of trains underway on each route 30 minutes ahead."""
    raw_trips = read_table(spark, data_dir, "raw_trips")
    return routes.forecast_service(raw_trips, train_until).predictions


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stops into four groups by traffic, stopped trains and alerts."""
    return cluster_stops(read_table(spark, data_dir, "raw_trips"))


def service_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each route's windows against its baseline and flag anomalies that had no alert."""
    return anomalies.service_anomalies(*read_tables(spark, data_dir, *LIVE_TABLES))
