"""Data tests for the event log. Envelope tests count deliveries; the others count event-level violations."""

from functools import partial

from pyspark.sql import DataFrame

from wayledger.events.chains import chain_gaps, illegal_transitions
from wayledger.events.payloads import contract_violations
from wayledger.operators.checks import (
    AcceptedValues,
    QueryCheck,
    MatchesRegex,
    NotNull,
    quality_report,
)
from wayledger.schemas import REQUIRED_EVENT_COLUMNS

ENVELOPE_CHECKS = (
    *map(NotNull, REQUIRED_EVENT_COLUMNS),
    # Events with a misspelled environment are silently excluded from all business metrics.
    AcceptedValues("environment", ("prod", "staging", "synthetic")),
    NotNull("environment", severity="warn"),
    AcceptedValues(
        "actor_type", ("traveler", "approver", "admin", "system"), severity="warn"
    ),
    # Event names follow the object_action convention.
    MatchesRegex("event_name", "[a-z]+(_[a-z]+)+", severity="warn"),
)


def event_log_tests(
    event_log: DataFrame, allowed: DataFrame, registry: DataFrame
) -> DataFrame:
    checks = (
        *ENVELOPE_CHECKS,
        QueryCheck("previous_status", "unbroken_chain", chain_gaps),
        QueryCheck(
            "new_status",
            "allowed_transition",
            partial(illegal_transitions, allowed=allowed),
        ),
        QueryCheck(
            "payload",
            "contract",
            partial(contract_violations, registry=registry),
            severity="warn",
        ),
    )
    return quality_report("bi_events", event_log, checks)
