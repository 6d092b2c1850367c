"""Skew-resistant window functions that stay parallel when one key holds a large share of all rows.

A standard window sorts each group in a single task. This module samples the input to detect skewed
groups and choose boundaries that range-partition them into evenly sized slices. The window runs per
slice, each slice of a skewed group is aggregated to one row, and the same window function over those
aggregates gives each slice the contribution of the others. Sampling only affects the boundaries; the
result is always exact. If no group is skewed, the plan falls back to a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    from_json,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

# Groups with fewer rows than this setting are not split.
SLICE_ROWS_SETTING = "spark.wayledger.sliceRows"
DEFAULT_SLICE_ROWS = 100_000
# Slice size scales with the input to target about half this many boundaries. Dropping one only merges two slices.
MAX_SLICE_BOUNDARIES = 16_384

_SAMPLES_PER_SLICE = 16
_UNSLICED = -1
_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def slice_rows(spark: SparkSession) -> int:
    """Return the configured maximum number of rows for a single task."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


@dataclass(frozen=True)
class Scan:
    """A window calculation that can be computed per slice and then merged.

    `over` applies it to a value over a window. `summarize` reduces a slice's values and sort keys to the
    partial aggregate that other slices need. `combine` merges the within-slice and cross-slice results.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def lag_scan(value: Column) -> Scan:
    """Build a scan for the previous row's `value`. It must be non-null, so wrap nullable columns in a struct."""
    return Scan(value, lambda v, window: lag(v).over(window), max_by, coalesce)


def lead_scan(value: Column) -> Scan:
    """Build a scan for the next row's `value`. It must be non-null, so wrap nullable columns in a struct."""
    return Scan(value, lambda v, window: lead(v).over(window), min_by, coalesce)


def sum_before(value: Column) -> Scan:
    """Build a scan for the running sum of all preceding rows, or 0 if there are none."""

    def running_sum(column: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(column).over(_earlier_rows(window)), lit(0))

    return Scan(
        value,
        running_sum,
        lambda v, _: F.sum(v),
        lambda local, offset: local + coalesce(offset, lit(0)),
    )


def max_before(value: Column) -> Scan:
    """Build a scan for the maximum non-null value of all preceding rows."""
    return Scan(
        value,
        lambda v, w: F.max(v).over(_earlier_rows(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def min_before(value: Column) -> Scan:
    """Build a scan for the minimum non-null value of all preceding rows."""
    return Scan(
        value,
        lambda v, w: F.min(v).over(_earlier_rows(w)),
        lambda v, _: F.min(v),
        least,
    )


def max_overall(value: Column) -> Scan:
    """Build a scan for the maximum non-null value of the whole group, including the current row."""

    def group_max(column: Column, window: WindowSpec) -> Column:
        return F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    return Scan(value, group_max, lambda v, _: F.max(v), greatest)


class OrderedGroups:
    """A skew-resistant window partitioned by `key` and sorted by `order`, ascending with nulls first.

    `reference_df` is sampled eagerly on construction. It only needs a similar distribution to the rows
    annotated later, so pass a stored table, such as the log before deduplication, rather than an expensive plan.
    Rows with equal `key` and `order` values always fall in the same slice.
    """

    def __init__(
        self, reference_df: DataFrame, key: Sequence[str], order: Sequence[str]
    ):
        self.key = list(key)
        self.order = list(order)
        self._slice = _slice_number(
            reference_df.select(*key, *order), self.key, self.order
        )

    def annotate(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column for each scan."""
        if self._slice is None:
            window = Window.partitionBy(self.key).orderBy(self.order)
            return rows.withColumns(
                {name: scan.over(scan.value, window) for name, scan in scans.items()}
            )

        sliced = rows.withColumn("_slice", self._slice)
        window = Window.partitionBy(*self.key, "_slice").orderBy(self.order)
        within_slice = sliced.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )
        # Safe to broadcast: each boundary adds at most two slices, giving at most 2 * MAX_SLICE_BOUNDARIES rows.
        cross_slice = broadcast(self._beyond_slices(sliced, scans))
        joined = within_slice.join(
            cross_slice, struct(*self.key, "_slice") == col("_slice_key"), "left"
        )
        combined = {
            name: scan.combine(col(name), col("_beyond")[name])
            for name, scan in scans.items()
        }
        return joined.withColumns(combined).drop("_slice", "_slice_key", "_beyond")

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.annotate(rows, **{output_col: sum_before(lit(1))}).withColumn(
            output_col, col(output_col) + 1
        )

    def _beyond_slices(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        sort_key = struct(*self.order)
        summaries = (
            sliced.filter(col("_slice") != _UNSLICED)
            .groupBy(*self.key, "_slice")
            .agg(
                *(
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        window = Window.partitionBy(self.key).orderBy("_slice")
        cross_slice = struct(
            *(scan.over(col(name), window).alias(name) for name, scan in scans.items())
        )
        return summaries.select(
            struct(*self.key, "_slice").alias("_slice_key"),
            cross_slice.alias("_beyond"),
        )


def _earlier_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _slice_number(df: DataFrame, key: list[str], order: list[str]) -> Column | None:
    """Return a slice index that follows the sort order within each skewed group, or None if none is skewed."""
    configured_slice_rows = slice_rows(df.sparkSession)
    total_rows = df.count()
    if total_rows <= 2 * configured_slice_rows:
        return None

    rows_per_slice = max(configured_slice_rows, 2 * total_rows // MAX_SLICE_BOUNDARIES)
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sort_key = struct(*key, *order)
    key_hash = xxhash64(*key)
    bounds = (
        df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_rank", row_number().over(Window.partitionBy(key).orderBy(order)))
        .filter(col("_rank") % samples_per_slice == 0)
        .limit(MAX_SLICE_BOUNDARIES)
        .agg(
            count("*").alias("size"),
            collect_set(key_hash).alias("groups"),
            to_json(collect_list(sort_key), _LOSSLESS_TIMESTAMP_OPTIONS).alias(
                "positions"
            ),
        )
        .first()
    )
    if not bounds.size:
        return None
    splits = sort_array(
        from_json(
            lit(bounds.positions), ArrayType(df.schema), _LOSSLESS_TIMESTAMP_OPTIONS
        )
    )
    return when(
        key_hash.isin(bounds.groups), _bisect_right(sort_key, splits, bounds.size)
    ).otherwise(_UNSLICED)


def _bisect_right(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements of a sorted array that are at most `value`, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    strides = [2**power for power in reversed(range(size.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
