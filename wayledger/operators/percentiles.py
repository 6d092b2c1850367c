"""Exact percentiles that, unlike Spark's `percentile`, do not collect a group's values in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from wayledger.operators.joins import lookup_join
from wayledger.operators.ordered import OrderedGroups, sum_before
from wayledger.scratch import materialize

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
Rollup = tuple[Callable[[Column], Column], Column]


def exact_percentiles(
    rows: DataFrame,
    key: Sequence[str],
    value: Column,
    percentiles: Mapping[str, float],
    **rollups: Rollup
) -> DataFrame:
    """Return one row per key with the named percentiles of the non-null values and the named `rollups`.

    Percentile p (from 0 to 1) of n sorted values is the value at position p * (n - 1), interpolated linearly.
    Rows are first aggregated into a histogram, and a cumulative count then locates each position.
    """
    histogram = rows.groupBy(struct(*key).alias("_group"), value.alias("_value")).agg(
        count(value).alias("_count"),
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in rollups.items()),
    )
    histogram = materialize(histogram, "histogram")
    sizes = histogram.groupBy("_group").agg(F.sum("_count").alias("_size"))
    groups = OrderedGroups(histogram, ["_group"], ["_value"])
    ranked = lookup_join(
        groups.annotate(histogram, _first_position=sum_before(col("_count"))),
        sizes,
        ["_group"],
    )
    summary = ranked.groupBy("_group", "_size").agg(
        *(
            _interpolated(fraction).alias(name)
            for name, fraction in percentiles.items()
        ),
        *(agg_fn(col(name)).alias(name) for name, (agg_fn, _) in rollups.items()),
    )
    return summary.select("_group.*", *rollups, *percentiles)


def _interpolated(fraction: float) -> Column:
    def value_at(position: Column) -> Column:
        return F.max(when(col("_first_position") <= position, col("_value"))).cast(
            "double"
        )

    position = fraction * (col("_size") - 1)
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * (position - floor(position))
