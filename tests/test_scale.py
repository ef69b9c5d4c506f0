"""Tests for physical plan properties that matter on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_input_df, stop_times
from tests.comparing import assert_rows_equal
from trackside.operators import journeys
from trackside.operators.overlap import find_candidate_pairs
from trackside.operators.stops import with_stop_name
from trackside.operators.timetable import stop_patterns
from trackside.plans.catalog import plans
from trackside.primitives import graphs
from trackside.primitives.ordered import order_by_number, with_position
from trackside.sinks.tables import partition_by_bucket

PLANS = plans()


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return lambda name: get_executed_plan(PLANS[name](spark, small_dir))


@pytest.fixture
def as_if_large(configure):
    """Lower Spark's size thresholds so that small tables are planned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have ``stop_id`` 0."""
    df = spark.range(300_000, numPartitions=16)
    return df.selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS stop_id")


@pytest.mark.parametrize(
    "name",
    [
        "underway_trips",
        "stations",
        "trip_id_suffix",
        "flatten_trips",
        "endpoint_updates",
    ],
)
def test_row_wise_plans_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("underway_trips", "EqualTo(underway,true)"),
        ("stations", "EqualTo(location_type,1)"),
        ("train_locations", "In(feed_id"),
        ("window_calendar", "GreaterThanOrEqual(updated_at"),
        ("alert_episodes", "EqualTo(has_delay_alert,true)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["train_locations", "latest_snapshots", "snapshot_changes"]
)
def test_unused_nested_fields_are_pruned(plan_of, name):
    assert not re.search("stop_time_updates|headsign_text", plan_of(name))


@pytest.mark.parametrize(
    "name", ["train_locations", "arrival_board", "busiest_stations"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_fill_stop_times_shuffles_once_for_all_window_passes(plan_of):
    assert plan_of("fill_stop_times").count("- Exchange") == 1


def test_stop_lookup_uses_skew_join_when_broadcast_is_disabled(
    spark, as_if_large, hot_rows
):
    stops = spark.range(1000).selectExpr("id AS stop_id", "string(id) AS stop_name")
    joined_df = with_stop_name(hot_rows, stops)
    plan = get_executed_plan(joined_df.groupBy("stop_id", "stop_name").agg(F.max("id")))
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_ordering_splits_skewed_group_across_tasks(as_if_large, hot_rows):
    numbered_df = with_position(
        hot_rows, order_by_number(["stop_id"], "id", block_rows=10_000)
    )
    partition_stats = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("position"))
        .collect()
    )
    assert max(max_position for *_, max_position in partition_stats) == 100_200
    assert max(n_rows for _, n_rows, _ in partition_stats) < 20_000


def test_skewed_partition_is_written_by_multiple_tasks(
    warehouse, as_if_large, hot_rows
):
    table = warehouse.table("hot", hot_rows.schema, partition_by_bucket("stop_id", 50))
    table.replace(hot_rows)
    n_files = dict(table.files().groupBy("bucket").count().collect())
    assert n_files["0"] >= 4
    assert sorted(n_files.values())[len(n_files) // 2] == 1


def test_routes_sharing_only_a_hub_are_not_candidate_pairs(spark):
    # Each of the 3,000 routes has 14 unique stops and shares both platforms of one terminal.
    route_stops = spark.range(3000 * 16).selectExpr(
        "id div 16 AS route_id", "if(id % 16 < 2, id % 16, id) AS stop_id"
    )
    assert find_candidate_pairs(route_stops, min_overlap=0.1).isEmpty()


def test_single_trip_patterns_of_one_route_are_ranked_across_tasks(spark, as_if_large):
    trips = spark.range(40_000).selectExpr("format_string('%05d', id) AS trip_id")
    ranked_df = stop_patterns(
        trips.selectExpr("trip_id", "trip_id AS stop_id", "1 AS stop_sequence"),
        trips.selectExpr("trip_id", "'6' AS route_id", "0 AS direction_id"),
    )
    ranks_match = F.bool_and(
        F.col("pattern_rank") == F.col("example_trip_id").cast("int") + 1
    )
    partition_stats = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), ranks_match)
        .collect()
    )
    assert all(
        n_rows < 10_000 and is_correct for _, n_rows, is_correct in partition_stats
    )


def test_hub_transfers_are_expanded_once_regardless_of_train_count(spark, monkeypatch):
    hub_row_counts, propagate = [], graphs.propagate

    def propagate_spy(nodes: DataFrame, *args) -> DataFrame:
        hub_row_counts.append(nodes.filter("node = 'H'").count())
        return propagate(nodes, *args)

    monkeypatch.setattr(graphs, "propagate", propagate_spy)
    stop_time_rows = [
        row for n in range(40) for row in stop_times(f"t{n}", "OH", start=100 + n)
    ]
    trips = [{"trip_id": f"t{n}", "service_id": "Weekday"} for n in range(40)]
    transfers = [
        dict(from_stop_id="H", to_stop_id=f"w{n}", min_transfer_time=n)
        for n in range(50)
    ]
    tables = dict(
        raw_stop_times=stop_time_rows,
        timetable_trips=trips,
        raw_stops=[],
        transfers=transfers,
    )
    arrivals = journeys.earliest_arrivals(
        *(make_input_df(spark, *item) for item in tables.items()), "O", 110
    )
    assert_rows_equal(
        arrivals, [("O", 110), ("H", 170), *((f"w{n}", 170 + n) for n in range(50))]
    )
    assert max(hub_row_counts) == 1
