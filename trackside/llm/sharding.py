"""Assign rows to equally sized shards, stratified by source.

The rows of each source are ordered by a seeded hash and spaced evenly between 0 and 1. Sorting all
rows by this fractional rank interleaves the sources proportionally, so any contiguous range,
including every shard and every part of a shard, preserves the source distribution.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.primitives.joins import skew_safe_join
from trackside.primitives.ordered import Ordering, with_position
from trackside.workspace import materialize


def assign_shards(
    df: DataFrame,
    n_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Shard row counts differ by at most one. The result depends only on the keys, sources and seed,
    not on the input partitioning. Null is a valid key or source. Rows with the same key and source
    get separate slots in an unspecified order. Existing ``shard`` and ``slot`` columns are
    replaced. All columns are shuffled, so use ``write_shards`` for rows that include the text.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    hashed_df = df.select(
        F.xxhash64(F.lit(seed), source).alias("stratum"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.struct("*").dropFields("shard", "slot").alias("row"),
    )
    hashed_df = materialize(hashed_df, "shard-draws")
    n_rows = max(hashed_df.count(), 1)

    # Split a stratum of n rows into blocks of about sqrt(n) rows to handle skewed sources.
    stratum_sizes = hashed_df.groupBy("stratum").agg(F.count("*").alias("n"))
    hash_order = Ordering(
        ["stratum"],
        ["draw"],
        F.floor(_hash_to_unit_interval("draw") * F.ceil(F.sqrt("n"))),
    )
    ranked_df = with_position(
        skew_safe_join(hashed_df, stratum_sizes, "stratum"), hash_order, "rank"
    )

    # Give each source its own offset. Otherwise all tiny sources would land in the middle shard.
    fractional_rank = (
        (F.col("rank") - 1 + _hash_to_unit_interval("stratum")) / F.col("n")
    ).alias("fraction")
    fractional_ranks_df = materialize(
        ranked_df.select(fractional_rank, "stratum", "row"), "shard-ranks"
    )
    global_order = Ordering(
        [], ["fraction", "stratum"], F.floor(F.col("fraction") * n_rows**0.5)
    )
    return (
        with_position(fractional_ranks_df, global_order)
        .withColumn("shard", F.expr(f"(position - 1) * {n_shards} DIV {n_rows}"))
        .withColumn(
            "first", F.expr(f"(shard * {n_rows} + {n_shards - 1}) DIV {n_shards} + 1")
        )
        .select(
            "row.*",
            F.col("shard").cast("int"),
            (F.col("position") - F.col("first")).alias("slot"),
        )
    )


def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
) -> None:
    """Write ``df`` to a new Parquet directory at ``path``, one file per shard, sorted by slot.

    Only the keys are ranked; the full rows are then joined to their shard assignments. Rows with
    the same key and source are written together at their earliest assigned shard and slot.
    """
    join_key = F.struct(key, source).alias("identity")
    assignments_df = (
        assign_shards(df.select(key, source), n_shards, seed, key, source)
        .groupBy(join_key)
        .agg(F.min(F.struct("shard", "slot")).alias("place"))
    )
    keyed_df = df.select(
        join_key, F.struct("*").dropFields("shard", "slot").alias("row")
    )
    sharded_df = keyed_df.join(assignments_df, "identity").select("row.*", "place.*")
    sorted_df = sharded_df.repartitionByRange(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _hash_to_unit_interval(hash_column: str) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return F.shiftright(hash_column, 11) / (1 << 53) + 0.5
