"""Punctuality and prediction accuracy metrics computed from the live feed history."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import is_true, all_not_null
from trackside.functions.gtfs import clock_seconds, service_of_date, trip_id_suffix
from trackside.functions.times import (
    HOUR_SECONDS,
    TWO_POLLS_SECONDS,
    WINDOW_SECONDS,
    epoch_seconds,
    add_seconds,
    seconds_between,
    window_index,
)
from trackside.primitives.graphs import find_roots
from trackside.primitives.tasks import estimate_task_count
from trackside.schemas import RUN_KEY
from trackside.workspace import materialize

ON_TIME_SECONDS = 300


def map_live_to_planned_trips(timetable_trips: DataFrame, *columns: str) -> DataFrame:
    """Return ``planned_trip_id`` and ``columns`` for each live ``trip_id`` and ``service_id``.

    If several timetable trips map to the same key, the smallest ``planned_trip_id`` is kept.
    """
    planned_trip = F.struct(F.col("trip_id").alias("planned_trip_id"), *columns)
    return (
        timetable_trips.filter(F.col("trip_id").contains("_"))
        .groupBy(trip_id_suffix("trip_id").alias("live_id"), "service_id")
        .agg(F.min(planned_trip).alias("plan"))
        .select(F.col("live_id").alias("trip_id"), "service_id", "plan.*")
    )


def trip_matching(raw_trips: DataFrame, timetable_trips: DataFrame) -> DataFrame:
    """Classify the trips of each recorded service day as matched, unseen or unplanned."""
    observed_trips = raw_trips.filter(all_not_null(*RUN_KEY))
    runs = observed_trips.groupBy(*RUN_KEY).agg(
        F.bool_or(is_true("underway")).alias("was_underway")
    )
    service_dates = observed_trips.select("start_date").distinct()
    # One small row per calendar day, so this is safe to broadcast at any scale.
    calendar = F.broadcast(
        service_dates.withColumn("service_id", service_of_date("start_date"))
    )
    planned_runs = map_live_to_planned_trips(timetable_trips, "route_id").join(
        calendar, "service_id"
    )
    status = (
        F.when(F.isnull("was_underway"), "unseen")
        .when(F.isnull("planned_trip_id"), "unplanned")
        .otherwise("matched")
    )
    return planned_runs.join(runs, list(RUN_KEY), "full").select(
        "start_date",
        "trip_id",
        status.alias("status"),
        "planned_trip_id",
        "route_id",
        is_true("was_underway").alias("was_underway"),
    )


def schedule_deviation(
    raw_trips: DataFrame,
    updates: DataFrame,
    timetable_trips: DataFrame,
    raw_stop_times: DataFrame,
) -> DataFrame:
    """Return each run's lateness at each stop with a stored prediction; negative if early.

    If a planned trip calls at a stop twice, its first call with a valid arrival time is used.
    """
    return _compute_lateness(
        raw_trips, updates, timetable_trips, _get_first_calls(raw_stop_times)
    )


def lateness_profile(
    raw_trips: DataFrame,
    updates: DataFrame,
    timetable_trips: DataFrame,
    raw_stop_times: DataFrame,
) -> DataFrame:
    """Return each run's lateness at every planned stop that it is known to have passed.

    Snapshots record only a train's next and final stop, so ``schedule_deviation`` skips stops, and
    includes predictions for stops that were never reached. Here a prediction is used only if it was
    made within one polling interval of the predicted arrival. Between two such observations,
    lateness is linearly interpolated over scheduled time. The output schema matches
    ``schedule_deviation``.

    Runs are joined to their planned trips as one row each, and exploded into stops only after the
    last shuffle.
    """
    n_partitions = estimate_task_count(raw_trips, updates, raw_stop_times)
    arrivals_by_stop = F.map_from_entries(
        F.collect_list(F.struct("stop_id", "predicted_arrival"))
    )
    scheduled_arrival = add_seconds("start_date", F.col("arrives"))
    run_stops = (
        _get_latest_predictions(raw_trips, updates, n_partitions)
        .filter(seconds_between("predicted_at", "predicted_arrival") <= WINDOW_SECONDS)
        .groupBy(*RUN_KEY)
        .agg(arrivals_by_stop.alias("reached"))
        .join(
            _collect_planned_calls(timetable_trips, raw_stop_times, n_partitions).hint(
                "merge"
            ),
            "trip_id",
        )
        .withColumn("plan", F.try_element_at("plans", service_of_date("start_date")))
        .select(*RUN_KEY, "reached", "plan.route_id", F.inline("plan.calls"))
        .withColumn(
            "known",
            seconds_between(scheduled_arrival, F.try_element_at("reached", "stop_id")),
        )
        .withColumn("fix", F.when(all_not_null("known"), F.struct("arrives", "known")))
    )

    over_clause = f"OVER (PARTITION BY {', '.join(RUN_KEY)} ORDER BY arrives, stop_id)"
    nearest_observations = {
        "before": F.expr(f"lag(fix) IGNORE NULLS {over_clause}"),
        "after": F.expr(f"lead(fix) IGNORE NULLS {over_clause}"),
    }
    lateness_delta = F.col("after.known") - F.col("before.known")
    elapsed_seconds = F.col("arrives") - F.col("before.arrives")
    span_seconds = F.greatest(
        F.col("after.arrives") - F.col("before.arrives"), F.lit(1)
    )
    lateness = F.coalesce(
        "known",
        F.col("before.known")
        + F.floor(lateness_delta * elapsed_seconds / span_seconds),
    )
    return (
        run_stops.withColumns(nearest_observations)
        .filter(lateness.isNotNull())
        .select(
            *RUN_KEY,
            "stop_id",
            "route_id",
            scheduled_arrival.alias("scheduled_arrival"),
            add_seconds(scheduled_arrival, lateness).alias("predicted_arrival"),
            lateness.alias("lateness_seconds"),
        )
    )


def on_time_performance(
    raw_trips: DataFrame,
    updates: DataFrame,
    timetable_trips: DataFrame,
    raw_stop_times: DataFrame,
    on_time_seconds: float = ON_TIME_SECONDS,
) -> DataFrame:
    """Aggregate on-time run counts and lateness at the terminus by service day and route."""
    terminal_calls = (
        raw_stop_times.groupBy("trip_id")
        .agg(
            F.max_by(F.struct("stop_id", "arrival_time"), "stop_sequence").alias("last")
        )
        .select(
            "trip_id",
            "last.stop_id",
            clock_seconds("last.arrival_time").alias("arrives"),
        )
    )
    lateness = F.col("lateness_seconds")
    return (
        _compute_lateness(raw_trips, updates, timetable_trips, terminal_calls)
        .groupBy("start_date", "route_id")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(lateness <= on_time_seconds).alias("n_on_time"),
            F.avg(lateness).alias("mean_lateness_seconds"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )


def prediction_accuracy(
    updates: DataFrame, horizon_step_minutes: int = 10
) -> DataFrame:
    """Measure arrival prediction error against the final prediction, by stop and horizon.

    Trip ids recur daily, so predictions are sessionized: a gap of over an hour starts a new visit
    to the stop. A visit's final prediction is treated as the ground truth, provided that it was
    made within one polling interval of the predicted arrival.
    """
    # One row per snapshot time for each trip and stop, so the time range bounds the partition size.
    latest_first_window = Window.partitionBy("trip_id", "stop_id").orderBy(
        F.desc("updated_at")
    )
    gap_seconds = seconds_between(
        "updated_at", F.lag("updated_at").over(latest_first_window)
    )
    final_prediction = F.when(F.col("is_last"), F.struct("arrival", "horizon"))
    error = seconds_between("arrival", "outcome.arrival")
    horizon_bucket = F.floor(F.col("horizon") / (60 * horizon_step_minutes))
    return (
        updates.filter(all_not_null("trip_id", "stop_id", "arrival"))
        .groupBy("trip_id", "stop_id", "updated_at")
        .agg(F.max("arrival").alias("arrival"))
        .withColumn("horizon", seconds_between("updated_at", "arrival"))
        .withColumn("is_last", ~is_true(gap_seconds <= HOUR_SECONDS))
        .withColumn(
            "outcome",
            F.last(final_prediction, ignorenulls=True).over(latest_first_window),
        )
        .filter("NOT is_last AND horizon >= 0")
        .filter(F.col("outcome.horizon") <= WINDOW_SECONDS)
        .groupBy(
            "stop_id", (horizon_bucket * horizon_step_minutes).alias("horizon_minutes")
        )
        .agg(
            F.count("*").alias("n_predictions"),
            F.avg(error).alias("mean_error_seconds"),
            F.avg(F.abs(error)).alias("mean_abs_error_seconds"),
        )
    )


def lateness_hotspots(profile: DataFrame, loss_seconds: float = 60) -> DataFrame:
    """Aggregate the change in ``lateness_profile`` on the leg into each stop, by route and stop.

    ``n_losing`` counts the approaches where lateness increased by more than ``loss_seconds``.
    """
    # A run has one row per planned stop, which bounds the partition size.
    run_window = Window.partitionBy(*RUN_KEY).orderBy("scheduled_arrival", "stop_id")
    lateness_delta = F.col("lateness_seconds") - F.col("previous.lateness_seconds")
    return (
        profile.withColumn(
            "previous", F.lag(F.struct("lateness_seconds")).over(run_window)
        )
        .filter(all_not_null("previous"))
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("n_approaches"),
            F.count_if(lateness_delta > loss_seconds).alias("n_losing"),
            F.avg(lateness_delta).alias("mean_lost_seconds"),
            F.max(lateness_delta).alias("max_lost_seconds"),
        )
    )


def knock_on_attribution(
    profile: DataFrame,
    late_seconds: float = ON_TIME_SECONDS,
    follow_seconds: float = TWO_POLLS_SECONDS,
) -> DataFrame:
    """Attribute each late run in a ``lateness_profile`` to its root-cause incident.

    A run's *onset* is the first stop that it reached more than ``late_seconds`` late. Its delay is
    attributed to a *leader* if, within ``follow_seconds`` of the onset, it arrived at a stop at
    most ``follow_seconds`` behind the train directly ahead, and that train was also late there and
    had an earlier onset. A late run without a leader is an *incident*. ``chain_depth`` is the
    number of leader links between a run and its incident.
    """
    profile = materialize(profile.withColumn("run", F.struct(*RUN_KEY)), "profile")
    is_late = F.col("lateness_seconds") > late_seconds
    late_runs = (
        profile.filter(is_late)
        .groupBy("run", "route_id")
        .agg(
            F.min(F.struct("predicted_arrival", "stop_id"))["stop_id"].alias(
                "onset_stop_id"
            ),
            F.min("predicted_arrival").alias("onset_at"),
            F.max("lateness_seconds").alias("max_lateness_seconds"),
        )
    )
    onsets = late_runs.select("run", "onset_at")
    leaders = (
        _find_late_followers(profile.withColumn("is_late", is_late), follow_seconds)
        .join(onsets, "run")
        .join(onsets.toDF("leader", "leader_onset_at"), "leader")
        .filter(F.col("leader_onset_at") < F.col("onset_at"))
        .filter(seconds_between("onset_at", "predicted_arrival") <= follow_seconds)
        .groupBy("run")
        .agg(F.min(F.struct("predicted_arrival", "leader"))["leader"].alias("leader"))
    )
    runs_with_leaders = materialize(late_runs.join(leaders, "run", "left"), "late-runs")
    roots = find_roots(
        runs_with_leaders.select("run", "leader", F.isnull("leader")).toDF(
            "node", "parent", "is_root"
        )
    )
    incidents = runs_with_leaders.select(
        "run", "route_id", "onset_stop_id", "onset_at"
    ).toDF("incident", "incident_route_id", "incident_stop_id", "incident_at")
    return (
        runs_with_leaders.join(roots.toDF("run", "incident", "chain_depth"), "run")
        .join(incidents, "incident")
        .select(
            "run.*",
            "route_id",
            "onset_stop_id",
            "onset_at",
            "max_lateness_seconds",
            *(F.col("leader")[name].alias(f"leader_{name}") for name in RUN_KEY),
            *(F.col("incident")[name].alias(f"incident_{name}") for name in RUN_KEY),
            "incident_route_id",
            "incident_stop_id",
            "incident_at",
            "chain_depth",
        )
    )


def _find_late_followers(arrivals: DataFrame, follow_seconds: float) -> DataFrame:
    """Find late arrivals of a ``run`` within ``follow_seconds`` of a late ``leader`` just ahead.

    Arrivals are partitioned by stop and time block. Those near the end of a block are replicated
    into the next one, so a single shuffle finds every preceding train within ``follow_seconds``.
    """
    block_seconds = max(HOUR_SECONDS, 6 * follow_seconds)
    arrival_epoch = epoch_seconds("predicted_arrival")
    own_block = F.floor(arrival_epoch / block_seconds)
    last_block = F.floor((arrival_epoch + math.ceil(follow_seconds)) / block_seconds)
    stop_window = Window.partitionBy("stop_id", "block").orderBy(
        "predicted_arrival", *RUN_KEY
    )
    late_run = F.when(F.col("is_late"), F.struct(*RUN_KEY))
    return (
        arrivals.select(*RUN_KEY, "stop_id", "predicted_arrival", "is_late")
        .withColumn("block", F.explode(F.sequence(own_block, last_block)))
        .repartition(estimate_task_count(arrivals), "stop_id", "block")
        .withColumn("leader", F.lag(late_run).over(stop_window))
        .withColumn("leader_at", F.lag("predicted_arrival").over(stop_window))
        .filter(
            F.col("is_late") & all_not_null("leader") & (F.col("block") == own_block)
        )
        .filter(seconds_between("leader_at", "predicted_arrival") <= follow_seconds)
        .select(F.struct(*RUN_KEY).alias("run"), "predicted_arrival", "leader")
    )


def _get_first_calls(raw_stop_times: DataFrame) -> DataFrame:
    """Return the first valid arrival time, as ``arrives``, for each planned trip and stop."""
    return (
        raw_stop_times.withColumn("arrives", clock_seconds("arrival_time"))
        .filter(all_not_null("arrives"))
        .groupBy("trip_id", "stop_id")
        .agg(F.min_by("arrives", "stop_sequence").alias("arrives"))
    )


def _collect_planned_calls(
    timetable_trips: DataFrame, raw_stop_times: DataFrame, n_partitions: int
) -> DataFrame:
    """Return one row per live ``trip_id`` with a ``plans`` map keyed by ``service_id``.

    Each value holds the ``route_id`` and ``calls``, the first call at each stop.
    """
    plan_entry = F.struct("service_id", F.struct("route_id", "calls"))
    return (
        _get_first_calls(raw_stop_times.repartition(n_partitions, "trip_id"))
        .filter(all_not_null("arrives"))
        .groupBy(F.col("trip_id").alias("planned_trip_id"))
        .agg(F.collect_list(F.struct("stop_id", "arrives")).alias("calls"))
        .join(
            map_live_to_planned_trips(timetable_trips, "route_id").hint("merge"),
            "planned_trip_id",
        )
        .filter(all_not_null("service_id"))
        .repartition(n_partitions, "trip_id")
        .groupBy("trip_id")
        .agg(F.map_from_entries(F.collect_list(plan_entry)).alias("plans"))
    )


def _get_latest_predictions(
    raw_trips: DataFrame, updates: DataFrame, n_partitions: int
) -> DataFrame:
    """Return the latest ``predicted_arrival`` and its ``predicted_at`` for each run and stop.

    Only predictions made while underway are used. They are pre-aggregated by trip id and hour to
    spread hot keys across tasks. The result has ``n_partitions`` partitions, hashed on ``trip_id``.
    """

    def partition_by_trip_and_hour(df: DataFrame) -> DataFrame:
        with_hour = df.withColumn("hour", window_index("updated_at", HOUR_SECONDS))
        return with_hour.repartition(n_partitions, "trip_id", "hour")

    # Predictions have no service day, so look it up from the trip row of the same snapshot.
    trip_observations = (
        partition_by_trip_and_hour(
            raw_trips.filter(F.col("underway") & all_not_null(*RUN_KEY))
        )
        .groupBy("trip_id", "hour")
        .agg(F.collect_set(F.struct("updated_at", "start_date")).alias("seen"))
    )
    matching_observations = F.filter(
        "seen", lambda obs: obs.updated_at == F.col("updated_at")
    )
    return (
        partition_by_trip_and_hour(updates.filter(all_not_null("stop_id", "arrival")))
        # Force a sort-merge join: Spark underestimates collected arrays and would broadcast them.
        .join(trip_observations.hint("merge"), ["trip_id", "hour"])
        .withColumn("start_date", F.explode(matching_observations["start_date"]))
        .groupBy(*RUN_KEY, "hour", "stop_id")
        .agg(F.max(F.struct("updated_at", "arrival")).alias("last"))
        .repartition(n_partitions, "trip_id")
        .groupBy(*RUN_KEY, "stop_id")
        .agg(
            F.max("last")["arrival"].alias("predicted_arrival"),
            F.max("last")["updated_at"].alias("predicted_at"),
        )
    )


def _compute_lateness(
    raw_trips: DataFrame,
    updates: DataFrame,
    timetable_trips: DataFrame,
    planned_calls: DataFrame,
) -> DataFrame:
    """Compare each run's latest predictions with ``planned_calls`` (one row per trip and stop)."""
    scheduled_arrival = add_seconds("start_date", F.col("arrives"))
    return (
        _get_latest_predictions(
            raw_trips, updates, estimate_task_count(raw_trips, updates)
        )
        .withColumn("service_id", service_of_date("start_date"))
        .join(
            map_live_to_planned_trips(timetable_trips, "route_id"),
            ["trip_id", "service_id"],
        )
        .join(
            planned_calls.filter(all_not_null("arrives")).withColumnRenamed(
                "trip_id", "planned_trip_id"
            ),
            ["planned_trip_id", "stop_id"],
        )
        .select(
            *RUN_KEY,
            "stop_id",
            "route_id",
            scheduled_arrival.alias("scheduled_arrival"),
            "predicted_arrival",
            seconds_between(scheduled_arrival, "predicted_arrival").alias(
                "lateness_seconds"
            ),
        )
    )
