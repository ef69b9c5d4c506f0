"""Tests that the tasks sorting stop times stay bounded in size as the timetable grows."""

from pyspark.sql import functions as F

from trackside.operators.timetable import fill_stop_times
from trackside.primitives import tasks


def test_fill_stop_times_scales_task_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 500)
    # Each trip has times only at its first and last stop, and every row is duplicated.
    stop_times_df = spark.range(6000).selectExpr(
        "string(id div 3) AS trip_id",
        "'A' AS stop_id",
        "int(id % 3) AS stop_sequence",
        "array('0:00:00', NULL, '0:02:00')[id % 3] AS arrival_time",
        "string(NULL) AS departure_time",
    )
    times_match = F.bool_and(
        F.col("time_seconds").eqNullSafe(60 * F.col("stop_sequence"))
    )
    filled_df = fill_stop_times(stop_times_df.union(stop_times_df))
    partition_stats = (
        filled_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), times_match)
        .collect()
    )
    assert sum(n_rows for _, n_rows, _ in partition_stats) == 6000
    assert all(
        n_rows <= 500 and is_correct for _, n_rows, is_correct in partition_stats
    )
