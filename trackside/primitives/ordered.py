"""Skew-safe lag, running aggregates and top-N over ordered groups of any size.

A plain window sends a whole group to one task, which fails on a hot key such as a terminal that
sees a third of all trains. Here each group is split into ordered blocks that are processed in
parallel. Only one summary row per block is shuffled by group, to carry totals across blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackside.functions import ColumnOrName, as_column
from trackside.primitives.tasks import estimate_task_count
from trackside.workspace import materialize

_BLOCK_COLUMN = "_block"

# How to merge two partial results of each supported aggregate.
_COMBINERS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class Ordering:
    """Groups by ``keys`` and sorts by the ``by`` columns, which must be unique within a group.

    ``block`` splits a group into chunks that fit in one task, and must be non-decreasing in sort
    order. Neither ``block`` nor any key may be null; wrap a nullable key in a struct.
    """

    keys: Sequence[str]
    by: Sequence[str]
    block: Column


def order_by_number(
    keys: Sequence[str], order_column: str, block_rows: int = 4096
) -> Ordering:
    """Order by an integer column, with at most ``block_rows`` distinct values per block."""
    return Ordering(keys, [order_column], F.floor(F.col(order_column) / block_rows))


def distinct_in_blocks(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Deduplicate rows and add a ``block`` column. Distinct rows per block must be bounded.

    Like ``distinct``, this also deduplicates map-side. But it shuffles by block, so a later
    ordering on the ``block`` column needs no further shuffle of the rows. For a large table, blocks
    are repartitioned before being exploded, across enough tasks that each can sort its partition.
    """
    non_key_struct = F.struct(
        *(name for name in rows.columns if name not in ordering.keys)
    )
    blocks_df = rows.groupBy(*ordering.keys, ordering.block.alias("block")).agg(
        F.collect_set(non_key_struct).alias("rows")
    )
    if (n_tasks := estimate_task_count(rows)) > 1:
        blocks_df = blocks_df.repartition(n_tasks, *ordering.keys, "block")
    return blocks_df.select(*ordering.keys, "block", F.inline("rows"))


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over all preceding or all following rows."""

    aggregate: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def agg_preceding(
    aggregate: Callable[[str], Column], value: ColumnOrName
) -> RunningAggregate:
    return RunningAggregate(aggregate, as_column(value), F.asc)


def agg_following(
    aggregate: Callable[[str], Column], value: ColumnOrName
) -> RunningAggregate:
    return RunningAggregate(aggregate, as_column(value), F.desc)


def with_running(
    rows: DataFrame, ordering: Ordering, **measures: RunningAggregate
) -> DataFrame:
    """Add a running aggregate per measure, excluding the current row; null if it has no values."""
    block_key = [*ordering.keys, _BLOCK_COLUMN]

    def build_window_exprs(
        partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: measure.aggregate(name).over(
                Window.partitionBy(*partition_by)
                .orderBy(*map(measure.direction, order_by))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            for name, measure in measures.items()
        }

    values = {name: measure.value for name, measure in measures.items()}
    blocked_df = rows.withColumns({**values, _BLOCK_COLUMN: ordering.block})
    # Only multi-block groups have a carry-over. If there are none, Spark drops the join at runtime.
    carry_df = (
        blocked_df.groupBy(*block_key)
        .agg(
            *(measure.aggregate(name).alias(name) for name, measure in measures.items())
        )
        .withColumns(build_window_exprs(ordering.keys, [_BLOCK_COLUMN]))
        .filter(reduce(or_, map(F.isnotnull, measures)))
        .select(*block_key, F.struct(*measures).alias("_carried"))
    )
    totals = {
        name: _COMBINERS[measure.aggregate](F.col(name), F.col("_carried")[name])
        for name, measure in measures.items()
    }
    return (
        blocked_df.withColumns(build_window_exprs(block_key, ordering.by))
        .join(carry_df, block_key, "left")
        .withColumns(totals)
        .select(*dict.fromkeys([*rows.columns, *measures]))
    )


def with_previous(rows: DataFrame, ordering: Ordering, *columns: str) -> DataFrame:
    """Add ``previous``: the preceding row's sort columns and ``columns``, null for the first row."""
    return with_running(
        rows, ordering, previous=agg_preceding(F.max, F.struct(*ordering.by, *columns))
    )


def with_position(
    rows: DataFrame, ordering: Ordering, name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_running(rows, ordering, **{name: agg_preceding(F.sum, F.lit(1))})
    return counted_df.withColumn(name, F.coalesce(name, F.lit(0)) + 1)


def with_position_by_ranges(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``with_position``, for sort keys that no expression splits evenly, such as string ids.

    Range partitioning samples the rows to build equal-sized partitions, which serve as the blocks.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    numbered_df = with_position(
        materialize(partitioned_df, "ranges"), Ordering(keys, order_by, F.col("_range"))
    )
    return numbered_df.drop("_range")


def get_top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit in every map task before the shuffle, so a hot group stays small.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], *version_columns: str
) -> DataFrame:
    """Return the row with the highest ``version_columns`` in each group."""
    return get_top_n_per_group(
        rows, keys, [F.desc(name) for name in version_columns], 1
    ).drop("position")


def get_first_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows of the whole table in the given order, for a preview."""
    return rows.orderBy(*order_by).limit(n)


def comparison_sides(
    versions_df: DataFrame, ordering: Ordering, id_column: str
) -> DataFrame:
    """Pair each version with the previous version so that the two can be diffed.

    Returns two rows per pair, with the group keys, ``old`` and ``new`` (structs of the sort
    columns, which must include ``id_column``), and the ``id_column`` and ``is_new`` of one side.
    Join the versions' content on the id and group by ``new`` to compare both sides in one pass.
    """
    sides = F.array(
        F.struct(
            F.col("old")[id_column].alias(id_column), F.lit(False).alias("is_new")
        ),
        F.struct(F.col("new")[id_column].alias(id_column), F.lit(True).alias("is_new")),
    )
    return (
        with_previous(versions_df, ordering)
        .filter(F.col("previous").isNotNull())
        .select(
            *ordering.keys,
            F.col("previous").alias("old"),
            F.struct(*ordering.by).alias("new"),
        )
        .select("*", F.inline(sides))
    )
