"""Per-route forecasts of alert probability and the number of trains underway.

Each example is a route and a five-minute window in which it has data. Features use no future data,
and an example is used for training only if its target window also ends by the cutoff.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.times import (
    WINDOWS_PER_DAY,
    WINDOWS_PER_HOUR,
    timestamp_lit,
    window_start_from_index,
    window_index,
)
from trackside.models.linear import Forecast, evaluate, fit
from trackside.operators.services import route_window_spec, rolling_sum, trips_by_window
from trackside.workspace import materialize

# Thresholds for counting trains by remaining stops, since trains with more stops left run longer.
_STOPS_LEFT_STEPS = (5, 9, 13)


def forecast_alerts(
    raw_trips: DataFrame, train_until: datetime, windows_ahead: int = 3
) -> Forecast:
    """Predict the ``probability`` that a route has an alert ``windows_ahead`` windows later."""
    alert = F.col("alert")
    features = {
        "has_alert": alert,
        "alerted_share": F.col("n_alerts")
        / F.greatest("n_underway", "n_alerts", F.lit(1)),
        "log_alerts": F.log1p("n_alerts"),
        "log_trains": F.log1p("n_underway"),
        "recent_alerts": _rolling_mean("alert", -2),
        "hour_alerts": _rolling_mean("alert", 1 - WINDOWS_PER_HOUR),
        "alert_age": alert * _rolling_mean("alert", 1 - WINDOWS_PER_HOUR),
        "day_alerts": _rolling_mean("alert", -WINDOWS_PER_DAY),
    }
    train_df, test_df = _examples(
        raw_trips, features, "alert", windows_ahead, train_until
    )
    model = fit(train_df, list(features), "target", family="binomial")
    predictions = test_df.select(
        "route_id",
        "window_start",
        (alert > 0).alias("alert_now"),
        (F.col("target") > 0).alias("label"),
        model.probability().alias("probability"),
    )
    label = F.col("label").cast("double")
    return evaluate(
        "alert forecast",
        predictions,
        model,
        n_scored=F.count(label),
        model_mse=F.avg((label - F.col("probability")) ** 2),
        best_constant_mse=F.var_pop(label),
    )


def forecast_service(
    raw_trips: DataFrame, train_until: datetime, windows_ahead: int = 6
) -> Forecast:
    """Predict each route's trains underway ``windows_ahead`` windows later, as ``forecast``."""
    yesterday_offset = windows_ahead - WINDOWS_PER_DAY
    yesterday_mean = F.avg("n_underway").over(
        route_window_spec(min(yesterday_offset - 2, 0), min(yesterday_offset + 2, 0))
    )
    features = {
        "trains": F.col("n_underway"),
        "waiting": F.col("n_waiting"),
        **{
            f"beyond_{stops}": F.col(f"n_beyond_{stops}") for stops in _STOPS_LEFT_STEPS
        },
        "recent_trains": _rolling_mean("n_underway", -2),
        "hour_trains": _rolling_mean("n_underway", 1 - WINDOWS_PER_HOUR),
        "day_trains": _rolling_mean("n_underway", -WINDOWS_PER_DAY),
        "trains_yesterday": F.coalesce(
            yesterday_mean, _rolling_mean("n_underway", 1 - WINDOWS_PER_HOUR)
        ),
    }
    train_df, test_df = _examples(
        raw_trips, features, "n_underway", windows_ahead, train_until
    )
    # Fit the change in count, so that with no training data the forecast is the current count.
    changes = train_df.withColumn("change", F.col("target") - F.col("n_underway"))
    model = fit(changes, list(features), "change")
    predictions = test_df.select(
        "route_id",
        "window_start",
        "n_underway",
        F.col("target").alias("actual"),
        F.greatest(F.col("n_underway") + model.score(), F.lit(0.0)).alias("forecast"),
    )
    actual = F.col("actual")
    return evaluate(
        "service forecast",
        predictions,
        model,
        n_scored=F.count(actual),
        model_mse=F.avg((actual - F.col("forecast")) ** 2),
        no_change_mse=F.avg((actual - F.col("n_underway")) ** 2),
        best_constant_mse=F.var_pop(actual),
    )


def _examples(
    raw_trips: DataFrame,
    features: Mapping[str, Column],
    metric_col: str,
    windows_ahead: int,
    train_until: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Build the training and test sets, split at ``train_until``.

    ``target`` is the value of ``metric_col`` in the target window, or null if that window is past
    the end of the data.
    """
    last_window = raw_trips.agg(window_index(F.max("updated_at"))).first()[0]
    target_window = F.col("window") + windows_ahead
    target = F.when(
        target_window <= F.lit(last_window),
        rolling_sum(metric_col, windows_ahead, windows_ahead),
    )
    examples = materialize(
        _aggregate_route_windows(raw_trips).select(
            "route_id",
            "window",
            window_start_from_index("window").alias("window_start"),
            metric_col,
            target.alias("target"),
            *(feature.cast("double").alias(name) for name, feature in features.items()),
        ),
        "route-examples",
    )
    cutoff = timestamp_lit(train_until)
    return (
        examples.filter(window_start_from_index(target_window + 1) <= cutoff),
        examples.filter(F.col("window_start") >= cutoff),
    )


def _aggregate_route_windows(raw_trips: DataFrame) -> DataFrame:
    """Count trips per route and window; ``alert`` is 1 if any input row has an alert."""
    underway = F.col("underway")
    trips = trips_by_window(
        raw_trips,
        F.count_if("has_delay_alert").alias("n_alert_rows"),
        F.min("num_stops_left").alias("stops_left"),
    )
    return trips.groupBy("route_id", "window").agg(
        F.count_if(underway).alias("n_underway"),
        F.count_if(~underway & all_not_null("trip_id")).alias("n_waiting"),
        F.count_if("alerted").alias("n_alerts"),
        (F.sum("n_alert_rows") > 0).cast("int").alias("alert"),
        *(
            F.count_if(underway & (F.col("stops_left") > stops)).alias(
                f"n_beyond_{stops}"
            )
            for stops in _STOPS_LEFT_STEPS
        ),
    )


def _rolling_mean(name: str, start_offset: int) -> Column:
    """Average a column over the route's recorded windows, ``start_offset`` to the current one."""
    return F.avg(name).over(route_window_spec(start_offset, 0))
