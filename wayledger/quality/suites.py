"""The warehouse's 31 data tests: 6 on the sources, 16 on staging and 9 on the fact table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, col

from wayledger.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    OneCurrent,
    Relationship,
    Unique,
    quality_report,
)
from wayledger.operators.unions import union_by_name
from wayledger.payments.facts import PRIOR_FAILURE_FLAG
from wayledger.statuses import PAYMENT_ACTIONS, PAYMENT_STATUSES, RESERVATION_STATUSES

RAW_PAYMENT_CHECKS = (Unique("id"), NotNull("id"), NotNull("reservation_id"))
RAW_RESERVATION_CHECKS = (
    NotNull("reservation_id"),
    NotNull("snapshot_date"),
    Unique(("reservation_id", "snapshot_date")),
)

# Row-level rules for staged payments, keyed by the rule name reported with each violation.
PAYMENT_ROW_RULES = {
    "reservation_missing": NotNull("reservation_id"),
    "status_unknown": AcceptedValues("status", PAYMENT_STATUSES),
    "action_unknown": AcceptedValues("action", PAYMENT_ACTIONS),
    "amount_negative": AcceptedRange("amount_usd", minimum=0),
    # The provider assigns the ID after initiation, and the source may be slow to populate it.
    "payment_id_missing": NotNull(
        "payment_id", where="action != 'initiation'", severity="warn"
    ),
}
STAGED_PAYMENT_CHECKS = (
    Unique("payment_event_id"),
    NotNull("payment_event_id"),
    *PAYMENT_ROW_RULES.values(),
)

HISTORY_CHECKS = (
    NotNull("reservation_id"),
    NotNull("new_status"),
    NotNull("valid_from"),
    NotNull("is_current"),
    AcceptedValues("new_status", RESERVATION_STATUSES),
    AcceptedValues("is_current", (True, False)),
    Unique(("reservation_id", "valid_from")),
    OneCurrent("reservation_id"),
)

FACT_CHECKS = (
    Unique("payment_key"),
    NotNull("payment_key"),
    NotNull("reservation_id"),
    NotNull("final_status"),
    NotNull("is_unresolved"),
    NotNull(PRIOR_FAILURE_FLAG),
    AcceptedValues("final_status", PAYMENT_STATUSES),
    AcceptedValues(PRIOR_FAILURE_FLAG, (True, False)),
    AcceptedRange("amount_usd", minimum=0),
)


def known_reservation_check(history: DataFrame) -> Relationship:
    """Build a foreign key check that only warns, as a payment can arrive before its reservation's first snapshot."""
    return Relationship("reservation_id", history, "reservation_id", severity="warn")


def source_tests(payments: DataFrame, snapshots: DataFrame) -> DataFrame:
    return quality_report("raw_payments", payments, RAW_PAYMENT_CHECKS).unionByName(
        quality_report("raw_reservations", snapshots, RAW_RESERVATION_CHECKS)
    )


def staging_tests(staged_payments: DataFrame, history: DataFrame) -> DataFrame:
    payment_checks = (*STAGED_PAYMENT_CHECKS, known_reservation_check(history))
    return quality_report("stg_payments", staged_payments, payment_checks).unionByName(
        quality_report("stg_reservations", history, HISTORY_CHECKS)
    )


def fact_tests(facts: DataFrame) -> DataFrame:
    return quality_report("fct_payments", facts, FACT_CHECKS)


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Union a run's reports, one row per test, and add `run_ok`, which is true if no test has an error outcome."""
    run_ok = bool_and(col("outcome") != "error").over(Window.partitionBy())
    return union_by_name(reports).withColumn("run_ok", run_ok)
