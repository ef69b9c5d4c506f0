"""Tests that block-partitioned window operations match a standard window over the whole group."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, to_tuples
from trackside.primitives.ordered import (
    order_by_number,
    comparison_sides,
    distinct_in_blocks,
    agg_preceding,
    agg_following,
    with_position,
    with_previous,
    with_running,
)

PRECEDING_ROWS_WINDOW_SQL = "OVER (PARTITION BY key ORDER BY id {} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


@pytest.fixture
def rows(spark):
    """Return skewed data with one hot key. Values are mostly null, so some blocks are all null."""
    return spark.range(-200, 400).selectExpr(
        "id",
        "struct(if(id % 2 = 0, NULL, pmod(hash(id), 9))) AS key",
        "if(pmod(hash(id, 1), 8) = 0, hash(id, 2) % 100, NULL) AS value",
    )


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_running_aggregates_match_window_functions(rows, block_rows):
    actual_df = with_running(
        rows,
        order_by_number(["key"], "id", block_rows),
        total=agg_preceding(F.sum, "value"),
        peak=agg_preceding(F.max, "value"),
        coming_low=agg_following(F.min, "value"),
    )
    expected_df = rows.selectExpr(
        "*",
        f"sum(value) {PRECEDING_ROWS_WINDOW_SQL.format('ASC')}",
        f"max(value) {PRECEDING_ROWS_WINDOW_SQL.format('ASC')}",
        f"min(value) {PRECEDING_ROWS_WINDOW_SQL.format('DESC')}",
    )
    assert_rows_equal(actual_df, to_tuples(expected_df))


@pytest.mark.parametrize("keys", [["key"], []])
def test_previous_row_and_position_match_lag_and_rank(rows, keys):
    ordering = order_by_number(keys, "id", 7)
    window = Window.partitionBy(*keys).orderBy("id")
    expected_df = rows.select(
        "*", F.lag(F.struct("id", "value")).over(window), F.rank().over(window)
    )
    actual_df = with_position(with_previous(rows, ordering, "value"), ordering)
    assert sorted(actual_df.collect()) == sorted(expected_df.collect())


def test_distinct_in_blocks(rows):
    deduplicated_df = distinct_in_blocks(
        rows.union(rows), order_by_number(["key"], "id", 7)
    )
    assert_rows_equal(deduplicated_df.select(rows.columns), to_tuples(rows))


def test_comparison_sides(spark):
    versions_df = spark.createDataFrame(
        [("a", 1), ("a", 5), ("a", 9), ("b", 2)], "key string, id int"
    )
    sides_df = comparison_sides(versions_df, order_by_number(["key"], "id", 4), "id")
    assert_rows_equal(
        sides_df.selectExpr("old.id AS old", "new.id AS new", "id", "is_new"),
        [(1, 5, 1, False), (1, 5, 5, True), (5, 9, 5, False), (5, 9, 9, True)],
    )
