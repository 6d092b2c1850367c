"""Deduplicate to one row per key using an aggregation.

Partial aggregation runs before the shuffle, so a key with billions of duplicates shuffles one row
per task. Nulls sort lowest, and ties in `order` are broken by the remaining columns from left to right,
which makes the result independent of input order. All columns are shuffled, so select the needed ones first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    return _one_per_key(df, key, order, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    return _one_per_key(df, key, order, F.max)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    remaining_cols = [
        name for name in df.columns if name not in key and name not in order
    ]
    deduplicated = df.groupBy(*key).agg(
        agg_func(struct(*order, *remaining_cols)).alias("chosen")
    )
    return deduplicated.select(*key, "chosen.*").select(df.columns)
