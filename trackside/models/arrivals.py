"""Correct the feed's predicted terminus arrival time for trains that are underway.

Feeds assume that the rest of a trip runs on schedule. In practice, delay accumulates at each stop,
grows faster under an alert, and tends to keep growing once it starts. The model estimates it.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions.times import (
    HOUR_SECONDS,
    WINDOW_SECONDS,
    add_seconds,
    seconds_between,
    timestamp_lit,
)
from trackside.models.linear import Forecast, clip, evaluate, fit
from trackside.models.sightings import run_history_window, build_run_observations
from trackside.schemas import RUN_KEY
from trackside.workspace import materialize


@dataclass(frozen=True)
class FeatureRanges:
    """Clipping bounds for each feature, so that outliers in the feed cannot distort the fit.

    No rows are dropped, but out-of-range values become indistinguishable. The defaults suit a
    metro; widen them for longer trips.
    """

    seconds_to_go: tuple[float, float] = (0, 2 * HOUR_SECONDS)
    stops_to_go: tuple[float, float] = (0, 40)
    last_slip_seconds: tuple[float, float] = (-600, 600)
    total_slip_seconds: tuple[float, float] = (-600, 1800)


def forecast_arrivals(
    raw_trips: DataFrame,
    updates: DataFrame,
    train_until: datetime,
    ranges: FeatureRanges = FeatureRanges(),
) -> Forecast:
    """Train on data before ``train_until`` and predict arrivals for all remaining observations.

    A run's ``outcome`` is its last ``feed_arrival``, provided that the train was at most one
    polling interval from arriving when it was last observed.
    """
    is_training = F.col("updated_at") < timestamp_lit(train_until)
    features = _build_features(ranges)
    # Derive labels from training rows only, so runs that span the cutoff do not leak their outcome.
    correction = F.when(
        is_training, seconds_between("feed_arrival", _run_outcome(is_training))
    )
    examples = materialize(
        build_run_observations(raw_trips, updates).select(
            *RUN_KEY,
            "updated_at",
            "feed_arrival",
            _run_outcome(F.lit(True)).alias("outcome"),
            correction.alias("correction"),
            *(feature.alias(name) for name, feature in features.items()),
        ),
        "arrival-examples",
    )
    model = fit(examples, list(features), "correction")
    predictions = examples.filter(~is_training).select(
        *RUN_KEY,
        "updated_at",
        "feed_arrival",
        "outcome",
        add_seconds("feed_arrival", F.rint(model.score())).alias("predicted_arrival"),
    )

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(seconds_between("outcome", prediction_col) ** 2))

    return evaluate(
        "arrival forecast",
        predictions,
        model,
        n_scored=F.count("outcome"),
        model_rmse=rmse("predicted_arrival"),
        feed_rmse=rmse("feed_arrival"),
    )


def _build_features(ranges: FeatureRanges) -> dict[str, Column]:
    """Build the feature columns, using only a run's current and earlier observations."""
    seconds_left = clip(
        seconds_between("updated_at", "feed_arrival"), *ranges.seconds_to_go
    )
    stops_left = clip(F.col("num_stops_left"), *ranges.stops_to_go)
    has_alert = F.col("alerted").cast("int")
    is_truncated = (~F.col("ends_there")).cast("int")
    first_arrival, max_arrival = (
        agg("feed_arrival").over(run_history_window()) for agg in (F.first, F.max)
    )
    truncated_seconds = clip(
        seconds_between("feed_arrival", max_arrival), *ranges.seconds_to_go
    )
    return {
        "seconds_to_go": seconds_left,
        "stops_to_go": stops_left,
        "alert": has_alert,
        "alerted_seconds_to_go": has_alert * seconds_left,
        "last_slip": clip(F.col("slip_seconds"), *ranges.last_slip_seconds),
        "total_slip": clip(
            seconds_between(first_arrival, "feed_arrival"), *ranges.total_slip_seconds
        ),
        # If the terminus is missing from a snapshot, feed_arrival refers to an earlier stop.
        "seconds_cut_off": is_truncated * truncated_seconds,
        "stops_cut_off": is_truncated * stops_left,
    }


def _run_outcome(condition: Column) -> Column:
    """Return the run's outcome, using only the observations that satisfy ``condition``."""
    run_window = run_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest = F.max(F.when(condition, F.struct("updated_at", "feed_arrival"))).over(
        run_window
    )
    has_arrived = (
        seconds_between(latest["updated_at"], latest["feed_arrival"]) <= WINDOW_SECONDS
    )
    return F.when(has_arrived, latest["feed_arrival"])
