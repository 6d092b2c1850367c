"""Event delivery monitoring: lag, replays and volume."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    stddev_samp,
    when,
    window,
)

from wayledger.events.deliveries import content_hash, event_dedup
from wayledger.functions.times import to_millis, millis_between, utc_day
from wayledger.operators.calendars import fill_missing_days
from wayledger.operators.percentiles import exact_percentiles

LATENESS_THRESHOLD = timedelta(minutes=5)


def receipt_lag() -> Column:
    """Return the milliseconds from event time to receipt time. Clock skew can make this negative."""
    return millis_between("occurred_at", "received_at")


def compute_arrival_lag(
    log: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute the receipt lag and load lag of each delivery, and flag those received late."""
    return log.select(
        "event_id",
        "source_service",
        "received_at",
        receipt_lag().alias("receipt_lag_ms"),
        millis_between("received_at", "loaded_at").alias("load_lag_ms"),
        (receipt_lag() > to_millis(lateness_threshold)).alias("is_late"),
    )


def compute_service_lag(
    log: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Compute late event counts and exact lag percentiles per service. Replays do not count as late."""
    lag = col("lag")
    count_conditions = {
        "event_count": lit(True),
        "timed_events": lag.isNotNull(),
        "late_events": lag > to_millis(lateness_threshold),
    }
    percentiles = {"median_lag_ms": 0.5, "p95_lag_ms": 0.95}
    report = exact_percentiles(
        event_dedup(log, "source_service", receipt_lag().alias("lag")),
        ["source_service"],
        lag,
        percentiles,
        max_lag_ms=(F.max, lag),
        **{
            name: (F.sum, when(condition, 1).otherwise(0))
            for name, condition in count_conditions.items()
        },
    )
    return report.select(
        "source_service", *count_conditions, *percentiles, "max_lag_ms"
    )


def compute_hourly_service_lag(
    log: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Aggregate delivery counts and lateness by service and hour of receipt. `log` may be a streaming DataFrame."""
    hourly = log.groupBy(window("received_at", "1 hour"), "source_service").agg(
        count("*").alias("deliveries"),
        count_if(receipt_lag() > to_millis(lateness_threshold)).alias(
            "late_deliveries"
        ),
        F.max(receipt_lag()).alias("max_lag_ms"),
    )
    return hourly.select(col("window.start").alias("window_start"), *hourly.columns[1:])


def compute_daily_traffic(log: DataFrame) -> DataFrame:
    """Count deliveries, events and replays per day, service and environment."""
    traffic = log.groupBy(
        utc_day("occurred_at").alias("event_date"), "source_service", "environment"
    ).agg(
        count("*").alias("deliveries"), count_distinct("event_id").alias("event_count")
    )
    deliveries = col("deliveries")
    replays = col("deliveries") - col("event_count")
    daily_service_total = F.sum(deliveries).over(
        Window.partitionBy("event_date", "source_service")
    )
    return traffic.withColumns(
        {
            "replays": replays,
            "replay_share": replays / deliveries,
            "environment_share": deliveries / daily_service_total,
        }
    )


def find_replayed_events(log: DataFrame) -> DataFrame:
    """Return events delivered more than once, with their delivery count, time span and a content consistency flag.

    Inconsistent content means that a producer is reusing ids, so deduplication is dropping real events.
    """
    events = (
        log.withColumn("content", content_hash())
        .groupBy("event_id")
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            millis_between(F.min("received_at"), F.max("received_at")).alias(
                "replay_span_ms"
            ),
            (F.min("content") == F.max("content")).alias("is_consistent"),
        )
    )
    return events.filter(col("deliveries") > 1)


def detect_volume_anomalies(
    log: DataFrame, baseline_days: int = 14, z_score_threshold: float = 3.0
) -> DataFrame:
    """Compare each service's daily load volume with a trailing baseline, including days with no deliveries."""
    daily_counts = (
        log.dropna(subset=["loaded_at", "source_service"])
        .groupBy("source_service", utc_day("loaded_at").alias("load_date"))
        .agg(count("*").alias("deliveries"))
    )
    gap_filled = fill_missing_days(
        daily_counts,
        ["source_service"],
        "load_date",
        daily_counts.agg(F.max("load_date")).scalar(),
    )
    baseline_window = (
        Window.partitionBy("source_service")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_baseline = count("*").over(baseline_window) == baseline_days
    with_baseline = gap_filled.withColumns(
        {
            "baseline_mean": when(
                has_baseline, avg("deliveries").over(baseline_window)
            ),
            "baseline_stddev": when(
                has_baseline, stddev_samp("deliveries").over(baseline_window)
            ),
        }
    )
    deviation = F.abs(col("deliveries") - col("baseline_mean"))
    return with_baseline.withColumn(
        "is_anomaly", deviation > z_score_threshold * col("baseline_stddev")
    )
