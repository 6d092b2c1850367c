"""Skew-tolerant lookup and temporal joins that avoid per-key cross products and split hot keys across tasks."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    unix_date,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import DateType

from wayledger.functions.times import to_micros
from wayledger.operators.ordered import (
    OrderedGroups,
    Scan,
    max_before,
    min_before,
    sum_before,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with one row per key.

    Spark broadcasts the lookup table if its measured size is small. Otherwise it splits skewed partitions, but
    only when both sides are shuffled for the join. A table just aggregated by the join key would keep its
    partitioning and prevent the split, so the key's hash is added to the join key to force a shuffle.
    """
    hashed_df, hashed_lookup = (
        side.withColumn("_key_hash", xxhash64(*key)) for side in (df, lookup_df)
    )
    joined = hashed_df.join(hashed_lookup, ["_key_hash", *key], how).drop("_key_hash")
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in df.columns)
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str], words: int = 2**21
) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    The keys are hashed into a broadcast bitmap of at most `words` 64-bit words. Its size is bounded
    regardless of the number of keys; more keys only raise the false positive rate.
    """
    key_hash = xxhash64(*key)
    word_index = pmod(shiftright(key_hash, 6), lit(words))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def join_latest_before(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    inclusive: bool = False,
) -> DataFrame:
    """As-of join each left row to the latest right row with the same key before `left_time`, or nulls if none.

    Ties on time go to the right row with the greatest values in its other columns. Null keys and null
    times never match. Both inputs are sampled first, so they should be cheap to read.
    """
    return _join_as_of(
        left, right, key, left_time, right_time, inclusive, backward=True
    )


def join_earliest_after(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    inclusive: bool = False,
) -> DataFrame:
    """Forward counterpart of `join_latest_before`. Ties on time go to the right row with the smallest values."""
    return _join_as_of(
        left, right, key, left_time, right_time, inclusive, backward=False
    )


def count_in_trailing_window(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    event_time_col: str,
    width: timedelta,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the number of `events` with the same key in [`time_col` - `width`, `time_col`).

    Each event increments a running total when it occurs and decrements it when it leaves the window.
    """
    event_micros = unix_micros(event_time_col)
    deltas = array(
        struct(event_micros.alias("_at"), lit(1).alias("_mark")),
        struct((event_micros + to_micros(width)).alias("_at"), lit(-1).alias("_mark")),
    )
    delta_events = events.dropna(subset=[key, event_time_col]).select(
        key, inline(deltas)
    )
    scanned = _scan_timeline(
        df,
        unix_micros(time_col),
        delta_events,
        key,
        sum_before(col("_mark")),
        inclusive=False,
    )
    return scanned.withColumnRenamed("_found", output_col)


def _join_as_of(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    inclusive: bool,
    backward: bool,
) -> DataFrame:
    # Spark recomputes a forward-looking window frame for every row, so negate the time instead.
    sign, nearest = (1, max_before) if backward else (-1, min_before)
    payload_cols = [
        right_time,
        *(name for name in right.columns if name not in (key, right_time)),
    ]
    events = right.dropna(subset=[key, right_time]).select(
        key,
        (sign * _epoch_number(right, right_time)).alias("_at"),
        struct(*payload_cols).alias("_mark"),
    )
    scanned = _scan_timeline(
        left,
        sign * _epoch_number(left, left_time),
        events,
        key,
        nearest(col("_mark")),
        inclusive,
    )
    return scanned.select(*left.columns, "_found.*")


def _scan_timeline(
    df: DataFrame,
    time: Column,
    events: DataFrame,
    key: str,
    scan: Scan,
    inclusive: bool,
) -> DataFrame:
    """Union rows and events into one timeline per key and add `_found`, the scan over each row's preceding events."""
    probes = df.select(key, time.alias("_at"), struct(*df.columns).alias("_row"))
    is_probe = isnotnull("_row")
    # Break ties by hash so that even a large number of entries with the same timestamp can be split into slices.
    timeline = probes.unionByName(events, allowMissingColumns=True).withColumns(
        {
            "_goes_last": is_probe if inclusive else ~is_probe,
            "_spread": xxhash64("_row", "_mark"),
        }
    )
    groups = OrderedGroups(timeline, [key], ["_at", "_goes_last", "_spread"])
    return (
        groups.annotate(timeline, _found=scan)
        .filter(is_probe)
        .select("_row.*", "_found")
    )


def _epoch_number(df: DataFrame, time_col: str) -> Column:
    return (
        unix_date(time_col)
        if df.schema[time_col].dataType == DateType()
        else unix_micros(time_col)
    )
