"""Unions of any number of DataFrames whose schemas may differ."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labelled_union(label_col: str, dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Like `union_by_name`, but prepend a `label_col` column with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )
