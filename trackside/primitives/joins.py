"""Join helper for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.functions import all_not_null


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(other, on, how)`` while keeping skewed keys splittable.

    Supports inner joins and all left join types.

    Spark broadcasts a side whose measured size is under the session's broadcast threshold.
    Otherwise it shuffles, and adaptive query execution (AQE) splits skewed partitions across tasks,
    unless the join shares its shuffle with an upstream or downstream aggregation or window. A
    null-safe comparison partitions by an expression that no other operator requires, so AQE can
    always apply the split.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    non_null_other = other.filter(all_not_null(*join_keys)).withColumnsRenamed(
        key_aliases
    )
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key))
        for key, other_key in key_aliases.items()
    ]
    return rows.join(non_null_other, conditions, how).drop(*key_aliases.values())
