"""Approximate aggregations using mergeable sketches, which are shuffled instead of raw rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null
from trackside.functions.times import seconds_between

# Frequent-stop sketches are pre-merged in this many groups so no single task merges them all.
_MERGE_GROUPS = 512


def daily_trip_sketches(updates: DataFrame, log2_registers: int = 12) -> DataFrame:
    """Compute the row count and a HyperLogLog ``sketch`` of trip ids per stop and ``day``.

    By default, a sketch uses at most 4 KB and has a standard error of 1.6%.
    """
    # HLL sketches ignore empty strings, so hash the ids first to count empty ones too.
    sketch = F.hll_sketch_agg(F.xxhash64("trip_id"), log2_registers)
    return (
        updates.filter(all_not_null("stop_id", "trip_id"))
        .groupBy("stop_id", F.col("updated_at").cast("date").alias("day"))
        .agg(F.count("*").alias("n_rows"), sketch.alias("sketch"))
    )


def approx_distinct_trips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per stop, daily and for ``all`` days, from ``daily_trip_sketches``."""
    daily_sketches = sketches.select(
        "stop_id", F.col("day").cast("string"), "n_rows", "sketch"
    )
    overall_sketches = sketches.groupBy("stop_id").agg(
        F.lit("all"), F.sum("n_rows"), F.hll_union_agg("sketch")
    )
    return (
        daily_sketches.union(overall_sketches)
        .toDF("stop_id", "period", "n_rows", "sketch")
        .withColumn("approx_trips", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def approx_position_age(raw_trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate per-route quantiles of position age at publication time for underway trains."""
    age = seconds_between("last_position_update", "updated_at")
    quantiles = F.percentile_approx(age, [0.5, 0.9, 0.99], math.ceil(1 / rank_error))
    return (
        raw_trips.filter(F.col("underway") & all_not_null("last_position_update"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("n_rows"),
            quantiles[0].alias("p50_seconds"),
            quantiles[1].alias("p90_seconds"),
            quantiles[2].alias("p99_seconds"),
            F.max(age).alias("max_seconds"),
        )
    )


def approx_frequent_stops(updates: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find stops that account for at least ``min_share`` of predictions, with estimated counts.

    A frequent-items sketch with m counters never underestimates, and overestimates by at most
    3.5 / m of the total row count. It is sized so this error bound is a quarter of ``min_share``.
    """
    max_items_tracked = F.lit(math.ceil(3.5 * 4 / min_share))
    max_results = F.lit(math.ceil(2 / min_share))

    def call_approx_top_k(phase: str, *args: Column) -> Column:
        return F.call_function(f"approx_top_k_{phase}", *args)

    return (
        updates.filter(all_not_null("stop_id"))
        .select(
            "stop_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            call_approx_top_k("accumulate", F.col("stop_id"), max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
        # Group by a constant so empty input returns no rows; merging zero sketches would fail.
        .groupBy(F.lit(True))
        .agg(
            call_approx_top_k("combine", F.col("sketch"), max_items_tracked).alias(
                "sketch"
            ),
            F.sum("n_rows").alias("total_rows"),
        )
        .select(
            F.inline(call_approx_top_k("estimate", F.col("sketch"), max_results)),
            "total_rows",
        )
        .toDF("stop_id", "approx_rows", "total_rows")
        .filter(F.col("approx_rows") / F.col("total_rows") >= min_share)
    )
