"""Approximate aggregations using mergeable sketches. Each scans the log once and shuffles only sketches."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from wayledger.events.deliveries import filter_production
from wayledger.events.monitoring import receipt_lag
from wayledger.functions.times import explode_periods, utc_day
from wayledger.schemas import DATE, LONG, schema_of
from wayledger.sources.tables import DatePartitionedTable

LAG_QUANTILES = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
HEAVY_HITTER_COLUMNS = ("subject_user_id", "correlation_id", "entity_id")

_DISTINCT_COUNT_COLUMNS = {"travelers": "subject_user_id", "journeys": "correlation_id"}
# 2**14 registers: at most 16 KB per sketch, and a standard error below 1%.
_HLL_PRECISION = 14
# Per-task frequent-item sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 64


def estimate_lag_quantiles(log: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate lag quantiles per service, by day and overall (null `event_date`), with rank error at most 1/accuracy."""
    lags = log.filter(isnotnull("received_at")).select(
        "source_service",
        utc_day("occurred_at").alias("event_date"),
        receipt_lag().alias("lag"),
    )
    keys = ["source_service", "event_date"]
    summary = lags.groupingSets([keys, keys[:1]], *keys).agg(
        count("*").alias("deliveries"),
        percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(LAG_QUANTILES)
    ]
    return summary.select(*keys, "deliveries", *quantiles)


def open_activity_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Open the activity sketch table, partitioned by day so that a daily run recomputes only recent partitions."""
    schema = schema_of(
        event_date=DATE,
        deliveries=LONG,
        **dict.fromkeys(_DISTINCT_COUNT_COLUMNS, BinaryType()),
    )
    return DatePartitionedTable(spark, path, schema, "event_date")


def build_daily_activity_sketches(log: DataFrame) -> DataFrame:
    """Count production deliveries and build HyperLogLog sketches of travelers and journeys for each day."""
    # Hash the ids first because the sketch would skip empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_PRECISION).alias(
            name
        )
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    by_day = filter_production(log).groupBy(utc_day("occurred_at").alias("event_date"))
    return by_day.agg(count("*").alias("deliveries"), *sketches)


def estimate_activity_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct travelers and journeys per day, week and month by merging the daily sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    with_periods = daily_sketches.select("*", explode_periods(col("event_date")))
    return with_periods.groupBy("grain", "period_start").agg(
        F.sum("deliveries").alias("deliveries"), *estimates
    )


def find_heavy_hitters(
    log: DataFrame, columns: Sequence[str] = HEAVY_HITTER_COLUMNS, share: float = 0.005
) -> DataFrame:
    """Return every value that occurs in at least `share` of all rows, and none below half that share.

    The sketch tracks enough items to keep its error below a fifth of `share`, so a threshold of three
    quarters of `share` leaves a margin against both false positives and false negatives.
    """
    max_items_tracked = lit(ceil(20 / share))
    top_k = lit(ceil(2 / share))
    partial_sketches = log.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        *(
            call_function("approx_top_k_accumulate", col(c), max_items_tracked).alias(c)
            for c in columns
        ),
    )
    # Group by a constant so that an empty log yields no rows; a global merge would fail.
    merged_sketches = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        *(
            call_function("approx_top_k_combine", col(c), max_items_tracked).alias(c)
            for c in columns
        ),
    )
    estimates = merged_sketches.withColumns(
        {c: call_function("approx_top_k_estimate", col(c), top_k) for c in columns}
    )
    value_counts = estimates.unpivot(
        "total_rows", list(columns), "key_column", "items"
    ).select(
        "key_column", inline("items").alias("key_value", "estimated_rows"), "total_rows"
    )
    return value_counts.filter(
        isnotnull("key_value")
        & (col("estimated_rows") >= 0.75 * share * col("total_rows"))
    )
