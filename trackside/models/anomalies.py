"""Detect service disruptions from observed train behaviour rather than from feed alerts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.times import WINDOWS_PER_HOUR, seconds_between, window_start
from trackside.models.sightings import run_history_window, build_run_observations
from trackside.schemas import RUN_KEY

# Lower bound on each signal's spread, so that a route with very low variance is not flagged for
# a minor deviation.
_MIN_SPREADS = {
    "slip_seconds": 15.0,
    "standing_share": 0.2,
    "position_age_seconds": 60.0,
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def service_anomalies(
    raw_trips: DataFrame,
    updates: DataFrame,
    threshold: float = 3.5,
    min_baseline_windows: int = WINDOWS_PER_HOUR,
) -> DataFrame:
    """Score each route's five-minute windows against the route's own baseline.

    Returns one row per route and window with a train underway. Three signals describe its trains:
    the mean slip in predicted terminus arrival since the previous observation, however old; the
    share of trains that passed no stop since then; and the median position age. A signal is null
    if no train provides it. The baseline is each signal's median and IQR-based spread over the
    route's alert-free windows. ``score`` is the highest robust z-score among the signals, and
    ``signal`` names that signal; both are null unless some signal has at least
    ``min_baseline_windows`` baseline windows. ``missed_by_alerts`` flags the anomalous windows in
    which no train on the route had an alert.
    """
    windows = (
        raw_trips.filter(all_not_null("route_id"))
        .groupBy("route_id", window_start("updated_at").alias("window_start"))
        .agg(
            F.bool_or("underway").alias("running"),
            F.bool_or(is_true("has_delay_alert")).alias("alerted"),
        )
        .filter("running")
        .join(
            _compute_signals(raw_trips, updates), ["route_id", "window_start"], "left"
        )
        .select("route_id", "window_start", "n_sightings", *_MIN_SPREADS, "alerted")
        .fillna({"n_sightings": 0})
    )

    # Each route has one row per five minutes here, so the date range bounds the partition size.
    route_window = Window.partitionBy("route_id")
    is_alert_free = ~F.col("alerted")

    def score_signal(signal: str) -> Column:
        baseline = F.when(is_alert_free, F.col(signal))
        quartiles = F.percentile(baseline, [0.25, 0.5, 0.75]).over(route_window)
        spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
        z_score = (F.col(signal) - quartiles[1]) / F.greatest(
            spread, F.lit(_MIN_SPREADS[signal])
        )
        is_scorable = all_not_null(signal) & (
            F.count(baseline).over(route_window) >= min_baseline_windows
        )
        return F.when(
            is_scorable, F.struct(z_score.alias("score"), F.lit(signal).alias("signal"))
        )

    return (
        windows.withColumn("worst", F.greatest(*map(score_signal, _MIN_SPREADS)))
        .select(*windows.columns, "worst.*")
        .withColumn("anomalous", is_true(F.col("score") > threshold))
        .withColumn("missed_by_alerts", F.col("anomalous") & is_alert_free)
    )


def _compute_signals(raw_trips: DataFrame, updates: DataFrame) -> DataFrame:
    # A terminus prediction is only comparable with another terminus prediction.
    prediction_window = Window.partitionBy(*RUN_KEY, "ends_there").orderBy("updated_at")
    slip = seconds_between(
        F.lag("feed_arrival").over(prediction_window), "feed_arrival"
    )
    is_comparable = F.col("ends_there") | ~F.lag("ends_there").over(
        run_history_window()
    )
    is_stalled = F.col("num_stops_left") == F.lag("num_stops_left").over(
        run_history_window()
    )
    return (
        build_run_observations(raw_trips, updates)
        .withColumns({"standing": is_stalled, "comparable": is_comparable})
        .withColumn("slip_seconds", F.when(F.col("comparable"), slip))
        .groupBy("route_id", window_start("updated_at").alias("window_start"))
        .agg(
            F.count("*").alias("n_sightings"),
            F.avg("slip_seconds").alias("slip_seconds"),
            F.avg(F.col("standing").cast("int")).alias("standing_share"),
            F.median("position_age").alias("position_age_seconds"),
        )
    )
