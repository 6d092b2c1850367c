"""Event delivery monitoring jobs: lag, replays, volume and traffic sources."""

from datetime import date, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from wayledger.events import monitoring, sketches
from wayledger.events.monitoring import LATENESS_THRESHOLD
from wayledger.plans.inputs import Inputs, LogSource
from wayledger.scratch import output_folder


def event_arrival_lag(
    spark: SparkSession,
    data_dir: str,
    late_after: timedelta = LATENESS_THRESHOLD,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Compute the receipt lag and load lag of each delivery."""
    return monitoring.compute_arrival_lag(
        Inputs(spark, data_dir, **source).log(), late_after
    )


def service_lag_report(
    spark: SparkSession,
    data_dir: str,
    late_after: timedelta = LATENESS_THRESHOLD,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Report late events and the exact median, p95 and maximum receipt lag per service."""
    return monitoring.compute_service_lag(
        Inputs(spark, data_dir, **source).log(), late_after
    )


def service_lag_quantiles_approx(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Estimate daily and overall receipt lag percentiles per service in a single pass."""
    return sketches.estimate_lag_quantiles(Inputs(spark, data_dir, **source).log())


def event_traffic_daily(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Count daily deliveries and replays by service and environment to identify retry storms and test traffic."""
    return monitoring.compute_daily_traffic(Inputs(spark, data_dir, **source).log())


def event_replay_report(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Report each replayed event's replay delay and whether its replays match the original."""
    return monitoring.find_replayed_events(Inputs(spark, data_dir, **source).log())


def feed_volume_anomalies(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Detect spikes and drops in each service's daily event volume relative to the preceding two weeks."""
    return monitoring.detect_volume_anomalies(Inputs(spark, data_dir, **source).log())


def active_travelers_approx(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh_from: date | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct travelers and journeys per day, week and month from stored daily sketches."""
    table = sketches.open_activity_table(
        spark, f"{output_folder(spark, output_dir)}/daily_activity"
    )
    table.replace_days(
        sketches.build_daily_activity_sketches(
            Inputs(spark, data_dir, log_dir, refresh_from).log()
        )
    )
    return sketches.estimate_activity_by_period(table.read())


def heavy_subjects_approx(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.005,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Find heavy-hitter accounts, journeys and entities in the log, which may indicate a bot or a stuck id."""
    return sketches.find_heavy_hitters(
        Inputs(spark, data_dir, **source).log(), share=share
    )
