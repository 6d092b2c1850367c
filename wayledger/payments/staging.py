"""The payment staging table: the latest cleaned version of each provider interaction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    count,
    equal_null,
    floor,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wayledger.functions.money import to_money
from wayledger.functions.times import to_micros, shift_timestamp
from wayledger.operators.latest import last_per_key
from wayledger.schemas import STAGED_PAYMENTS
from wayledger.sources.tables import DatePartitionedTable
from wayledger.sources.upsert import Upsert, merge_upsert

# How far before the high watermark to read each extract, to capture late-arriving updates.
LOOKBACK = timedelta(days=3)

_KEY = ["payment_event_id"]
# Order row versions by update time, then by the remaining columns to break ties deterministically.
_VERSION_ORDER = [
    "updated_at",
    *(name for name in STAGED_PAYMENTS.names if name not in (*_KEY, "updated_at")),
]


def clean_payments(raw: DataFrame) -> DataFrame:
    """Rename the key column, convert unassigned (empty) payment ids to null and cast amounts to decimal."""
    return raw.withColumnRenamed("id", "payment_event_id").withColumns(
        {
            "payment_id": nullif("payment_id", lit("")),
            "amount_usd": to_money(col("amount_usd")),
        }
    )


def stg_payments(raw: DataFrame) -> DataFrame:
    """Clean raw payments and deduplicate to the latest version of each interaction."""
    return last_per_key(
        clean_payments(raw).select(STAGED_PAYMENTS.names), _KEY, _VERSION_ORDER
    )


def staging_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the staging table, partitioned by creation date (not update date) so rows rarely change partition."""
    return DatePartitionedTable(
        spark,
        path,
        STAGED_PAYMENTS,
        "created_date",
        "created_at",
        cluster_by=["reservation_id"],
    )


def filter_by_lookback(
    extract: DataFrame, target: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Keep rows updated strictly after the target's high watermark minus `lookback`, or all rows on the first run."""
    watermark_micros = target.agg(unix_micros(F.max("updated_at"))).first()[0]
    return extract.filter(
        _is_within_lookback(
            timestamp_micros(lit(watermark_micros).cast("long")), lookback
        )
    )


def merge_extract(
    table: DatePartitionedTable, extract: DataFrame, lookback: timedelta = LOOKBACK
) -> None:
    """Upsert a daily extract's rows within the lookback. The extract takes precedence on equal update times."""
    updates = filter_by_lookback(extract, table.read_for_update(), lookback)
    merge_upsert(table, stg_payments(updates), _KEY, version=["updated_at"])


def build_change_upsert(table: DatePartitionedTable, changes: DataFrame) -> Upsert:
    """Build an upsert of raw rows with no lookback filter. The result is independent of arrival order."""
    return Upsert(table, stg_payments(changes), _KEY, _VERSION_ORDER)


def staged_after_extracts(
    raw: DataFrame, extracts: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the result of merging every extract in date order, in a single pass and without writing a table."""
    in_lookback = _with_high_watermark(raw, extracts).filter(
        _is_within_lookback(col("newest_stored"), lookback)
    )
    versions = clean_payments(in_lookback).select(
        *STAGED_PAYMENTS.names, "extract_date"
    )
    return last_per_key(versions, _KEY, ["updated_at", "extract_date"]).drop(
        "extract_date"
    )


def summarize_required_lookback(raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """Count extract rows by the minimum lookback, in whole days, that includes them (null if none does)."""
    days_behind = floor(
        (unix_micros("newest_stored") - unix_micros("updated_at"))
        / to_micros(timedelta(days=1))
    )
    required_days = when(
        _is_within_lookback(col("newest_stored"), timedelta(0)), 0
    ).otherwise(days_behind + 1)
    counts = (
        _with_high_watermark(raw, extracts)
        .filter(isnotnull("extract_date"))
        .groupBy(required_days.alias("lookback_days"))
        .agg(count("*").alias("extract_rows"))
    )
    cumulative_rows = F.sum("extract_rows").over(
        Window.orderBy(asc_nulls_last("lookback_days"))
    )
    cumulative_share = cumulative_rows / F.sum("extract_rows").over(
        Window.partitionBy()
    )
    return counts.withColumn(
        "admitted_share", when(isnotnull("lookback_days"), cumulative_share)
    )


def missed_updates(incremental: DataFrame, full_refresh: DataFrame) -> DataFrame:
    """Find interactions that are missing or stale in an incrementally merged table compared with a full refresh."""
    sides = [
        df.select(*_KEY, struct(*STAGED_PAYMENTS.names).alias(side))
        for side, df in (("full", full_refresh), ("merged", incremental))
    ]
    mismatches = (
        sides[0].join(sides[1], _KEY, "left").filter(~equal_null("full", "merged"))
    )
    differing_cols = [
        when(~equal_null(f"full.{c}", f"merged.{c}"), c) for c in STAGED_PAYMENTS.names
    ]
    return mismatches.select(
        *_KEY,
        when(isnull("merged"), "missing").otherwise("stale").alias("problem"),
        when(isnotnull("merged"), concat_ws(",", *differing_cols)).alias(
            "differing_columns"
        ),
        col("merged.updated_at").alias("merged_updated_at"),
        col("full.updated_at").alias("full_updated_at"),
    )


def _with_high_watermark(raw: DataFrame, extracts: DataFrame) -> DataFrame:
    """Union raw and extract rows, adding the staging high watermark as of the start of each row's run.

    The latest update always passes the lookback filter and is never overwritten by an older one, so the
    watermark can be derived from earlier batches without replaying their merges.
    """
    all_rows = raw.unionByName(extracts, allowMissingColumns=True)
    prior_runs_window = Window.orderBy("extract_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        all_rows.groupBy("extract_date")
        .agg(F.max("updated_at").alias("newest"))
        .select(
            "extract_date",
            F.max("newest").over(prior_runs_window).alias("newest_stored"),
        )
    )
    # There is one row per daily extract, so the unpartitioned window above and this broadcast both stay small.
    return all_rows.join(broadcast(watermarks), "extract_date", "left")


def _is_within_lookback(high_watermark: Column, lookback: timedelta) -> Column:
    return high_watermark.isNull() | (
        col("updated_at") > shift_timestamp(high_watermark, -lookback)
    )
