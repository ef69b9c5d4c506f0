"""Model tests: examples against reference SQL, held-out accuracy and look-ahead leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import time_after_noon, make_input_df, observation
from tests.comparing import assert_matches_sql, assert_rows_equal, to_tuples
from trackside.functions.times import timestamp_lit
from trackside.models.anomalies import service_anomalies
from trackside.models.arrivals import FeatureRanges, forecast_arrivals
from trackside.models.routes import forecast_alerts, forecast_service
from trackside.models.stop_clusters import cluster_stops
from trackside.plans import learning
from trackside.plans.catalog import get_equivalent_sql
from trackside.plans.learning import TRAIN_UNTIL
from trackside.sinks.warehouse import LIVE_TABLES
from trackside.sources.tables import read_tables

# Forecast name -> (forecast function, input tables, prediction column, label column).
FORECASTS = {
    "arrival": (forecast_arrivals, LIVE_TABLES, "predicted_arrival", "outcome"),
    "alert": (forecast_alerts, ["raw_trips"], "probability", "label"),
    "service": (forecast_service, ["raw_trips"], "forecast", "actual"),
}


@pytest.fixture(scope="module")
def forecasts(spark, system_dir):
    return {
        name: forecast_fn(*read_tables(spark, system_dir, *table_names), TRAIN_UNTIL)
        for name, (forecast_fn, table_names, *_) in FORECASTS.items()
    }


@pytest.mark.parametrize("tables", ["small_dir", "messy_dir"])
@pytest.mark.parametrize("name", FORECASTS)
def test_every_example_has_prediction(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    predictions_df = getattr(learning, f"{name}_forecast")(spark, data_dir)
    _, _, prediction_col, _ = FORECASTS[name]
    assert_matches_sql(
        predictions_df.drop(prediction_col),
        get_equivalent_sql(f"{name}_examples"),
        data_dir,
    )
    assert all(
        value is not None and value == value
        for (value,) in to_tuples(predictions_df[[prediction_col]])
    )


def test_forecasts_outperform_baselines(forecasts):
    arrival, alert, service = (forecast.errors for forecast in forecasts.values())
    assert min(errors["n_scored"] for errors in (arrival, alert, service)) > 1000
    assert arrival["model_rmse"] < 0.8 * arrival["feed_rmse"]
    assert alert["model_mse"] < 0.9 * alert["best_constant_mse"]
    assert service["model_mse"] < 0.8 * min(
        service["no_change_mse"], service["best_constant_mse"]
    )


@pytest.mark.parametrize("name", FORECASTS)
def test_future_rows_do_not_leak_into_model_or_predictions(
    spark, system_dir, forecasts, name
):
    forecast_fn, table_names, _, label_col = FORECASTS[name]

    def forecast_until(end: datetime):
        is_before_end = F.col("updated_at") < timestamp_lit(end)
        input_dfs = (
            df.where(is_before_end)
            for df in read_tables(spark, system_dir, *table_names)
        )
        return forecast_fn(*input_dfs, TRAIN_UNTIL)

    assert forecast_until(TRAIN_UNTIL).model.weights == pytest.approx(
        forecasts[name].model.weights
    )
    cutoff = datetime(2026, 1, 3, 8)
    all_predictions_df = forecasts[name].predictions
    time_col = F.col("updated_at" if name == "arrival" else "window_start")
    expected_df = all_predictions_df.where(time_col < timestamp_lit(cutoff)).drop(
        label_col
    )
    assert_rows_equal(
        forecast_until(cutoff).predictions.drop(label_col), to_tuples(expected_df)
    )


@pytest.mark.parametrize("alert", [False, True])
def test_forecasts_handle_constant_history(spark, alert):
    rows = [
        observation("a", time_after_noon(5 * n), has_delay_alert=alert)
        for n in range(30)
    ]
    history_df = make_input_df(spark, "raw_trips", rows)
    probabilities = [
        row.probability
        for row in forecast_alerts(
            history_df, time_after_noon(100)
        ).predictions.collect()
    ]
    assert probabilities == pytest.approx([float(alert)] * 10, abs=0.1)
    assert_rows_equal(
        forecast_service(history_df, time_after_noon(100)).predictions.select(
            "forecast"
        ),
        [(1.0,)] * 10,
    )


@pytest.mark.parametrize("tables", ["small_dir", "system_dir", "messy_dir"])
def test_clusters_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters_df = learning.stop_clusters(spark, data_dir)
    assert_matches_sql(
        clusters_df.drop("cluster"), get_equivalent_sql("stop_activity"), data_dir
    )

    stops_pdf = clusters_df.toPandas()
    features = np.c_[
        np.log(stops_pdf.n_rows), stops_pdf.stopped_share, stops_pdf.alert_share
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_ids, assignments = np.unique(stops_pdf.cluster, return_inverse=True)
    centroids = np.array(
        [
            features[stops_pdf.cluster == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= {0, 1, 2, 3}
    assert (squared_distances.argmin(axis=1) == assignments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        <= 0.5 * (features**2).sum()
    )


def test_stops_with_identical_features_form_one_cluster(spark):
    rows = [observation("a", time_after_noon(0), location=stop_id) for stop_id in "PQR"]
    assert_rows_equal(
        cluster_stops(make_input_df(spark, "raw_trips", rows)).select("cluster"),
        [(0,)] * 3,
    )


def test_only_injected_delays_are_flagged_as_anomalies(spark):
    # The train stalls before polls 20 and 30, but only the second stall has a delay alert.
    trips, updates = [], []
    for poll in range(40):
        n_stalls = (poll >= 20) + (poll >= 30)
        updated_at = time_after_noon(5 * poll)
        state = {"num_stops_left": 50 - poll + n_stalls, "has_delay_alert": poll == 30}
        trips.append(observation("a", updated_at, **state))
        arrival = time_after_noon(300 + 5 * n_stalls, seconds=poll % 3)
        updates.append({"trip_id": "a", "updated_at": updated_at, "arrival": arrival})
    scored_df = service_anomalies(
        make_input_df(spark, "raw_trips", trips),
        make_input_df(spark, "raw_stop_time_updates", updates),
    )
    assert_rows_equal(
        scored_df.where("anomalous").select(
            "window_start", "signal", "missed_by_alerts"
        ),
        [
            (time_after_noon(100), "slip_seconds", True),
            (time_after_noon(150), "slip_seconds", False),
        ],
    )


def test_longer_delays_score_higher_even_across_data_gap(spark):
    # The delay grows by 10 minutes before poll 20 and by 60 before poll 25. The train is missing from
    # polls 30 to 36 and reappears with another 35 minutes of delay. Poll 5 has no prediction.
    polls = [*range(30), *range(37, 40)]
    trips = [
        observation("a", time_after_noon(5 * poll), num_stops_left=50 - poll)
        for poll in polls
    ]
    delay_by_poll = {
        poll: 10 * (poll >= 20) + 60 * (poll >= 25) + 35 * (poll >= 37)
        for poll in polls
    }
    updates = [
        {
            "trip_id": "a",
            "updated_at": time_after_noon(5 * poll),
            "arrival": time_after_noon(300 + minutes),
        }
        for poll, minutes in delay_by_poll.items()
        if poll != 5
    ]
    scored_df = service_anomalies(
        make_input_df(spark, "raw_trips", trips),
        make_input_df(spark, "raw_stop_time_updates", updates),
    )
    assert_rows_equal(
        scored_df.select("window_start"),
        [(time_after_noon(5 * poll),) for poll in polls],
    )
    assert_rows_equal(
        scored_df.where("anomalous").select("window_start", "slip_seconds", "score"),
        [
            (time_after_noon(100), 600.0, 40.0),
            (time_after_noon(125), 3600.0, 240.0),
            (time_after_noon(185), 2100.0, 140.0),
        ],
    )


def test_wider_feature_ranges_reduce_error_on_long_trips(spark):
    # Each train is delayed by one minute per hour of remaining travel, on trips of up to nine hours.
    trips, updates = [], []
    for i in range(80):
        start, hours = 2000 * (i >= 70), 3 + i % 7
        for elapsed, arrival in ((0, 60 * hours), (61 * hours, 61 * hours)):
            key_fields = {
                "trip_id": str(i),
                "updated_at": time_after_noon(start + elapsed),
            }
            trips.append(observation(*key_fields.values()))
            updates.append(key_fields | {"arrival": time_after_noon(start + arrival)})
    tables = make_input_df(spark, "raw_trips", trips), make_input_df(
        spark, "raw_stop_time_updates", updates
    )
    wide_ranges = FeatureRanges(seconds_to_go=(0, 36_000))
    default_rmse = forecast_arrivals(*tables, time_after_noon(1000)).errors[
        "model_rmse"
    ]
    assert (
        forecast_arrivals(*tables, time_after_noon(1000), wide_ranges).errors[
            "model_rmse"
        ]
        < 0.2 * default_rmse
    )


def test_anomalies_correlate_with_held_out_alerts(spark, system_dir):
    scored_df = learning.service_anomalies(spark, system_dir)
    anomaly_rates = dict(
        to_tuples(
            scored_df.groupBy("alerted").agg(F.avg(F.col("anomalous").cast("int")))
        )
    )
    assert 0 < anomaly_rates[False] < 0.05
    assert anomaly_rates[True] > 5 * anomaly_rates[False]
