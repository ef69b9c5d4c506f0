"""Helpers to union multiple DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union ``dfs`` by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def union_tagged(dfs_by_name: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union the DataFrames, adding each one's name as ``tag_column``. Missing columns are null."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_column), "*")
        for name, df in dfs_by_name.items()
    )
    return union_all(tagged_dfs, allow_missing_columns=True)
