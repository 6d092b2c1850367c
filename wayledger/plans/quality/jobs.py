"""Data quality jobs: test reports for each layer and checks that list the underlying violations."""

from datetime import datetime, timedelta
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayledger.events.chains import illegal_transitions
from wayledger.events.payloads import contract_violations
from wayledger.functions.times import utc_midnight
from wayledger.operators.unions import labelled_union
from wayledger.payments.facts import fct_payments
from wayledger.plans.defaults import REPORT_AS_OF
from wayledger.plans.inputs import Inputs, LogSource
from wayledger.quality import findings, suites
from wayledger.quality.log_suite import event_log_tests
from wayledger.scratch import materialize


def source_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six raw source tests. They depend on no model, so a failure indicates an upstream issue."""
    inputs = Inputs(spark, data_dir)
    return suites.source_tests(inputs.read("raw_payments"), inputs.snapshots()).drop(
        "table_rows"
    )


def staging_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen tests on staged payments and the status history, two of which are warning-only."""
    inputs = Inputs(spark, data_dir)
    staged_df = materialize(inputs.staged_payments(), "staged")
    history_df = materialize(inputs.history(), "history")
    return suites.staging_tests(staged_df, history_df).drop("table_rows")


def fact_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine tests on the fact table's grain, statuses and amounts."""
    inputs = Inputs(spark, data_dir)
    return suites.fact_tests(
        fct_payments(inputs.staged_payments(), inputs.history())
    ).drop("table_rows")


def event_log_test_report(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Run the event log tests covering the envelope, status chains and payload contracts."""
    inputs = Inputs(spark, data_dir, **source)
    report_df = event_log_tests(
        inputs.log(),
        inputs.read("allowed_transitions"),
        inputs.read("payload_registry"),
    )
    return report_df.drop("table_rows")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the raw tables and flag whether their rows match or conflict."""
    inputs = Inputs(spark, data_dir)
    payments_df = inputs.read("raw_payments").withColumnRenamed("id", "key_id")
    snapshots_df = inputs.snapshots().withColumnRenamed("reservation_id", "key_id")
    duplicates_by_table = {
        "raw_reservations": findings.find_duplicate_keys(
            snapshots_df, ["key_id", "snapshot_date"]
        ),
        "raw_payments": findings.find_duplicate_keys(payments_df, ["key_id"]),
    }
    return labelled_union("table_name", duplicates_by_table)


def check_payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged payment rows with missing, unknown or negative values, returning one row per rule violation."""
    violations_df = findings.find_rule_violations(
        Inputs(spark, data_dir).staged_payments(), suites.PAYMENT_ROW_RULES
    )
    return violations_df.select(
        "payment_event_id",
        "rule_name",
        "severity",
        "payment_id",
        "reservation_id",
        "action",
        "status",
        "amount_usd",
    )


def check_orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment events with no reservation status history, whose revenue cannot be attributed to a company."""
    inputs = Inputs(spark, data_dir)
    orphans_df = suites.known_reservation_check(inputs.history()).violations(
        inputs.staged_payments()
    )
    return orphans_df.select(
        "payment_event_id",
        "payment_id",
        "reservation_id",
        "status",
        "amount_usd",
        "created_at",
    )


def check_allowed_transitions(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Find lifecycle events whose status transition is not allowed for their entity type."""
    inputs = Inputs(spark, data_dir, **source)
    return illegal_transitions(inputs.log(), inputs.read("allowed_transitions"))


def check_payload_contract(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Find payloads that violate or lack a registered contract for their event name and version."""
    inputs = Inputs(spark, data_dir, **source)
    return contract_violations(inputs.log(), inputs.read("payload_registry"))


def check_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_AS_OF,
    max_age: timedelta = timedelta(hours=24),
    log_dir: str | None = None,
) -> DataFrame:
    """Report when each feed and event service last delivered data, and whether it is stale."""
    inputs = Inputs(spark, data_dir, log_dir)
    check_freshness = partial(findings.check_freshness, as_of=as_of, max_age=max_age)
    freshness_by_table = {
        "bi_events": check_freshness(
            inputs.log(), col("loaded_at"), by=["source_service"]
        ),
        "raw_payments": check_freshness(inputs.read("raw_payments"), col("updated_at")),
        "raw_reservations": check_freshness(
            inputs.snapshots(), utc_midnight("snapshot_date")
        ),
    }
    return labelled_union("table_name", freshness_by_table)
