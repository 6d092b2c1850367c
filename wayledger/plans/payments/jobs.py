"""Payment reporting jobs: governed metrics, failures, retries and outstanding balances."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from wayledger.events.reconcile import find_outstanding_pay_later
from wayledger.payments import audits, retries
from wayledger.payments import metrics as governed
from wayledger.payments.facts import RETRY_WINDOW, aggregate_to_payments
from wayledger.payments.staging import staged_after_extracts
from wayledger.plans.defaults import REPORT_AS_OF
from wayledger.plans.inputs import FactSource, Inputs, LogAndFactSource
from wayledger.scratch import materialize, output_folder
from wayledger.sources.tables import publish_table


def payment_metrics_overall(
    spark: SparkSession, data_dir: str, **source: Unpack[FactSource]
) -> DataFrame:
    """Compute overall revenue, payment count, failure count, revenue per attempt and failure rate."""
    return governed.query_metrics(Inputs(spark, data_dir, **source).payments())


def payment_metrics_by_dimension(
    spark: SparkSession, data_dir: str, **source: Unpack[FactSource]
) -> DataFrame:
    """Compute the governed metrics separately by company, policy, method, final status and reservation."""
    return governed.metrics_by_dimension(
        Inputs(spark, data_dir, **source).payments_with_company()
    )


def payment_metrics_by_time(
    spark: SparkSession, data_dir: str, **source: Unpack[FactSource]
) -> DataFrame:
    """Compute the governed metrics by day, week and month of payment initiation."""
    return governed.metrics_by_time(Inputs(spark, data_dir, **source).payments())


def payment_metrics_filtered(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("total_revenue", "payment_count", "avg_payment_value"),
    by: Sequence[str] = ("company_id", "payment_policy"),
    where: str = "final_status = 'succeeded'",
    **source: Unpack[FactSource],
) -> DataFrame:
    """Run a metrics query. Defaults to the value of successful payments by company and policy."""
    return governed.query_metrics(
        Inputs(spark, data_dir, **source).payments_with_company(), metrics, by, where
    )


def payment_metrics_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **source: Unpack[FactSource],
) -> DataFrame:
    """Publish a cube of the governed metrics over month, company, policy and method for dashboards."""
    cube_df = governed.metrics_cube(
        Inputs(spark, data_dir, **source).payments_with_company()
    )
    return publish_table(
        cube_df, f"{output_folder(spark, output_dir)}/payment_metrics_cube"
    )


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the changes to reported daily revenue from refunds, corrections and backfills in new extracts."""
    inputs = Inputs(spark, data_dir)
    merged_df = staged_after_extracts(
        inputs.read("raw_payments"), inputs.read("raw_payment_updates")
    )
    return governed.restatement(inputs.payments(), aggregate_to_payments(merged_df))


def prior_failure_window(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = RETRY_WINDOW,
    **source: Unpack[FactSource],
) -> DataFrame:
    """Count failed attempts on the same reservation within each payment's lookback window."""
    return retries.prior_failure_counts(_attempts(spark, data_dir, **source), within)


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, **source: Unpack[FactSource]
) -> DataFrame:
    """Match each failed payment to the next successful payment on the same reservation, if any."""
    return retries.failure_recoveries(_attempts(spark, data_dir, **source))


def payment_retry_chains(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = RETRY_WINDOW,
    **source: Unpack[FactSource],
) -> DataFrame:
    """Build retry chains, returning each payment's preceding failure, first attempt and attempt number."""
    return retries.retry_chains(_attempts(spark, data_dir, **source), within)


def repeated_charges(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = RETRY_WINDOW,
    **source: Unpack[FactSource],
) -> DataFrame:
    """Find likely duplicate charges: successful payments for the same reservation and amount within a time window."""
    return audits.find_duplicate_charges(
        Inputs(spark, data_dir, **source).payments(), within
    )


def missed_back_fills(
    spark: SparkSession,
    data_dir: str,
    within: timedelta = audits.CALLBACK_WINDOW,
    **source: Unpack[FactSource],
) -> DataFrame:
    """Find initiations with no payment id, distinguishing abandoned attempts from real payments' missed backfills."""
    return audits.find_missed_backfills(
        Inputs(spark, data_dir, **source).staged_payments(), within
    )


def pay_later_outstanding(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    **source: Unpack[LogAndFactSource],
) -> DataFrame:
    """Find approved or completed pay-later bookings that are unpaid and so not yet counted as revenue."""
    inputs = Inputs(spark, data_dir, **source)
    return find_outstanding_pay_later(inputs.log(), inputs.payments(), as_of)


def _attempts(
    spark: SparkSession, data_dir: str, **source: Unpack[FactSource]
) -> DataFrame:
    columns = [
        "payment_key",
        "reservation_id",
        "final_status",
        "amount_usd",
        "initiated_at",
        "resolved_at",
    ]
    return materialize(
        Inputs(spark, data_dir, **source).payments().select(columns), "payments"
    )
