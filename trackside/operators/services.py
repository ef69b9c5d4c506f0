"""Features and reports for each service (route).

The history can be heavily skewed by route, so rows are reduced with two-phase aggregation first.
Window functions partitioned by route then process one row per five minutes.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackside.functions import all_not_null, fraction_true
from trackside.functions.times import (
    WINDOWS_PER_DAY,
    WINDOWS_PER_HOUR,
    window_start_from_index,
    window_index,
)
from trackside.schemas import RUN_KEY


def service_measures() -> list[Column]:
    """Return aggregate expressions for a group of trip rows. Null flags are treated as false."""
    return [
        F.count("*").alias("n_trips"),
        F.count_if("underway").alias("n_underway"),
        F.count_if("has_delay_alert").alias("n_alerts"),
        F.sum("num_stops_left").alias("total_stops_left"),
    ]


def service_features(raw_trips: DataFrame) -> DataFrame:
    """Build the feature table of total, underway and alerted trips per snapshot time and route."""
    return raw_trips.groupBy("updated_at", "route_id").agg(*service_measures())


def route_window_spec(start: int, end: int) -> WindowSpec:
    """Return a per-route range frame with ``start`` and ``end`` offsets in five-minute windows."""
    return Window.partitionBy("route_id").orderBy("window").rangeBetween(start, end)


def rolling_sum(name: str, start: int, end: int) -> Column:
    """Sum a column over ``route_window_spec``. Missing five-minute windows count as 0."""
    return F.coalesce(F.sum(name).over(route_window_spec(start, end)), F.lit(0))


def trips_by_window(raw_trips: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by non-null route, five-minute ``window`` and trip id, adding any ``measures``.

    ``underway`` and ``alerted`` are true if any row in the group has the corresponding flag set.
    Both are false for a null trip id.
    """
    return (
        raw_trips.filter(all_not_null("route_id"))
        .groupBy("route_id", window_index("updated_at").alias("window"), "trip_id")
        .agg(
            (all_not_null("trip_id") & (F.count_if("underway") > 0)).alias("underway"),
            (all_not_null("trip_id") & (F.count_if("has_delay_alert") > 0)).alias(
                "alerted"
            ),
            *measures,
        )
    )


def service_feature_history(raw_trips: DataFrame) -> DataFrame:
    """Count distinct underway and alerted trips per route and window, with lags and trailing means.

    No row depends on future data, so the table can be used for training without leakage.
    """
    trailing_hour = (1 - WINDOWS_PER_HOUR, 0)
    one_day_lag = (-WINDOWS_PER_DAY, -WINDOWS_PER_DAY)
    return (
        trips_by_window(raw_trips)
        .groupBy("route_id", "window")
        .agg(
            F.count_if("underway").alias("n_underway"),
            F.count_if("alerted").alias("n_alerts"),
        )
        .select(
            "route_id",
            window_start_from_index("window").alias("window_start"),
            "n_underway",
            "n_alerts",
            rolling_sum("n_underway", -1, -1).alias("underway_previous"),
            rolling_sum("n_underway", *one_day_lag).alias("underway_day_before"),
            (rolling_sum("n_underway", *trailing_hour) / WINDOWS_PER_HOUR).alias(
                "underway_hour_mean"
            ),
            (rolling_sum("n_alerts", *trailing_hour) / WINDOWS_PER_HOUR).alias(
                "alerts_hour_mean"
            ),
        )
    )


def service_rollup(raw_trips: DataFrame) -> DataFrame:
    """Roll up underway rows by day, route and direction, from ``level`` 3 to 0 (grand total)."""
    group_cols = ("day", "route_id", "direction")
    # Pre-aggregate by run so the rollup does not expand every input row once per level.
    run_counts = (
        raw_trips.filter("underway")
        .withColumn("day", F.col("updated_at").cast("date"))
        .groupBy(*group_cols, *RUN_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("location_status") == "STOPPED_AT").alias("n_stopped"),
            F.count_if("has_delay_alert").alias("n_alerts"),
        )
    )
    return (
        run_counts.rollup(*group_cols)
        .agg(
            (len(group_cols) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct(*RUN_KEY).alias("n_runs"),
            F.sum("n_stopped").alias("n_stopped"),
            (F.sum("n_alerts") / F.sum("n_rows")).alias("alert_share"),
        )
        .select("level", *group_cols, "n_rows", "n_runs", "n_stopped", "alert_share")
    )


def alert_episodes(raw_trips: DataFrame) -> DataFrame:
    """Group each route's consecutive five-minute windows with delay alerts into episodes.

    ``n_trips`` counts the distinct trips affected, and ``peak_trips`` is the maximum in any window.
    """
    alerts = (
        raw_trips.filter(F.col("has_delay_alert") & all_not_null("route_id"))
        .select("route_id", window_index("updated_at").alias("window"), "trip_id")
        .distinct()
    )
    # Gaps and islands: window index minus row number is constant across consecutive windows.
    row_num = F.row_number().over(Window.partitionBy("route_id").orderBy("window"))
    episode_spec = Window.partitionBy("route_id", "episode")
    alert_windows = (
        alerts.groupBy("route_id", "window")
        .agg(F.count("trip_id").alias("n_trips"))
        .withColumn("episode", F.col("window") - row_num)
        .select(
            "route_id",
            "window",
            F.min("window").over(episode_spec).alias("first_window"),
            F.count("*").over(episode_spec).alias("n_windows"),
            F.max("n_trips").over(episode_spec).alias("peak_trips"),
        )
    )
    return (
        alerts.join(alert_windows, ["route_id", "window"])
        .groupBy("route_id", "first_window", "n_windows", "peak_trips")
        .agg(F.count_distinct("trip_id").alias("n_trips"))
        .select(
            "route_id",
            window_start_from_index("first_window").alias("episode_start"),
            window_start_from_index(F.col("first_window") + F.col("n_windows")).alias(
                "episode_end"
            ),
            "n_windows",
            "n_trips",
            "peak_trips",
        )
    )


def stop_activity(raw_trips: DataFrame) -> DataFrame:
    """Count underway observations per stop, with the fractions that were stopped and alerted."""
    return (
        raw_trips.filter(F.col("underway") & all_not_null("location"))
        .groupBy(F.col("location").alias("stop_id"))
        .agg(
            F.count("*").alias("n_rows"),
            fraction_true(F.col("location_status") == "STOPPED_AT").alias(
                "stopped_share"
            ),
            fraction_true("has_delay_alert").alias("alert_share"),
        )
    )
