import random
from decimal import Decimal

import pytest

from tests.rows import (
    at,
    collect_by_key,
    interaction,
    make_raw_payments_df,
    collect_records,
    sighting,
    make_raw_reservations_df,
    values,
)
from wayledger.payments import audits, metrics, retries
from wayledger.payments.facts import (
    PRIOR_FAILURE_FLAG,
    fct_payments,
    aggregate_to_payments,
    add_prior_failure_flag,
)
from wayledger.payments.staging import stg_payments
from wayledger.reservations.history import stg_reservations


def payments(spark, *rows):
    return aggregate_to_payments(stg_payments(make_raw_payments_df(spark, *rows)))


def make_failed_payment(row_id: str, failed_at, **overrides) -> dict:
    return interaction(
        row_id,
        **{"status": "failed", "created_at": failed_at, "updated_at": failed_at}
        | overrides,
    )


def test_staging_keeps_latest_version_and_nulls_only_empty_ids(spark):
    raw_df = make_raw_payments_df(
        spark,
        interaction("a", status="refunded", updated_at=at(days=1), payment_id=""),
        interaction("a"),
        interaction("a", updated_at=None),
        interaction("b", payment_id=" "),
    )
    staged = collect_by_key(
        stg_payments(raw_df), "payment_event_id", "payment_id", "status"
    )
    assert staged == {"a": (None, "refunded"), "b": (" ", "succeeded")}


def test_interactions_aggregate_to_one_fact_row(spark):
    raw_df = make_raw_payments_df(
        spark,
        interaction("1", payment_id="p", action="initiation", status="pending"),
        interaction("2", payment_id="p", created_at=at(seconds=4)),
        interaction(
            "3",
            payment_id="p",
            status="refunded",
            amount_usd=80.5,
            created_at=at(days=2),
        ),
    )
    history_df = stg_reservations(
        make_raw_reservations_df(
            spark, sighting(0, "pending", company_id="b"), sighting(1, "approved")
        )
    )
    assert collect_records(fct_payments(stg_payments(raw_df), history_df)) == [
        {
            "payment_key": "p",
            "reservation_id": "trip",
            "company_id": "acme",
            "final_status": "refunded",
            "final_action": "resolution",
            "amount_usd": Decimal("80.5"),
            "payment_method": "wallet",
            "payment_policy": "pay_now",
            "initiated_at": at(),
            "resolved_at": at(days=2),
            "is_unresolved": False,
            PRIOR_FAILURE_FLAG: False,
        }
    ]


def test_updated_at_ties_are_broken_by_lexicographically_greatest_id(spark):
    tied_df = payments(
        spark,
        interaction("t10", payment_id="p"),
        interaction("t9", payment_id="p", status="processing"),
    )
    assert values(tied_df, "final_status") == ["processing"]


def test_interactions_without_payment_id_become_separate_payments(spark):
    unassigned_df = payments(
        spark, interaction("a", payment_id=None), interaction("b", payment_id="")
    )
    assert collect_by_key(unassigned_df, "payment_key", "is_unresolved") == {
        "unassigned_a": True,
        "unassigned_b": True,
    }


def test_prior_failure_24h_window_includes_start_and_excludes_end(spark):
    failure_times = {
        "a day before": at(hours=-24),
        "too long before": at(hours=-24, microseconds=-1),
        "just before": at(microseconds=-1),
        "at the start": at(),
    }
    rows = [interaction(case, reservation_id=case) for case in failure_times]
    rows += [
        make_failed_payment(f"failure {case}", ts, reservation_id=case)
        for case, ts in failure_times.items()
    ]
    rows += [
        make_failed_payment(
            "only itself", at(hours=-1), created_at=at(), reservation_id="own"
        ),
        interaction("after a success"),
        interaction("the success", created_at=at(hours=-1)),
        interaction("without reservation", reservation_id=None),
        make_failed_payment(
            "failure without reservation", at(hours=-1), reservation_id=None
        ),
    ]
    flagged_df = add_prior_failure_flag(payments(spark, *rows)).filter(
        PRIOR_FAILURE_FLAG
    )
    assert sorted(values(flagged_df, "payment_key")) == ["a day before", "just before"]


@pytest.mark.usefixtures("any_slicing")
def test_prior_failure_flag_and_count_match_brute_force_on_skewed_data(spark):
    rng = random.Random(1)
    rows = [
        interaction(
            str(n),
            reservation_id=rng.choice(["busy", "busy", None, *[f"r{n % 25}"] * 3]),
            status=rng.choice(["failed", "succeeded"]),
            created_at=at(hours=6 * rng.randrange(24)),
            updated_at=at(hours=6 * rng.randrange(24)),
        )
        for n in range(400)
    ]
    expected = {
        row["id"]: sum(
            other is not row
            and row["reservation_id"] is not None
            and (other["reservation_id"], other["status"])
            == (row["reservation_id"], "failed")
            and 0 < (row["created_at"] - other["updated_at"]).total_seconds() <= 86_400
            for other in rows
        )
        for row in rows
    }
    attempts_df = payments(spark, *rows)
    assert (
        collect_by_key(
            retries.prior_failure_counts(attempts_df), "payment_key", "prior_failures"
        )
        == expected
    )
    flags = collect_by_key(
        add_prior_failure_flag(attempts_df), "payment_key", PRIOR_FAILURE_FLAG
    )
    assert flags == {key: count > 0 for key, count in expected.items()}


def test_retry_chain_has_no_length_limit_and_resets_after_24h_gap(spark):
    rows = [make_failed_payment(f"try{n}", at(hours=20 * n)) for n in range(70)]
    rows += [
        interaction("paid", created_at=at(hours=20 * 70)),
        interaction("later", created_at=at(days=90)),
    ]
    chains = collect_by_key(
        retries.retry_chains(payments(spark, *rows)),
        "payment_key",
        "parent_key",
        "root_key",
        "attempt_no",
    )
    assert chains["try0"] == (None, "try0", 1)
    assert chains["paid"] == ("try69", "try0", 71)
    assert chains["later"] == (None, "later", 1)


def test_second_success_with_same_amount_within_24h_is_duplicate_charge(spark):
    charges_df = payments(
        spark,
        interaction("first"),
        interaction("again", created_at=at(hours=24)),
        interaction("other amount", created_at=at(hours=25), amount_usd=99.0),
        interaction("next stay", created_at=at(hours=49)),
        make_failed_payment("declined", at(hours=50)),
    )
    assert collect_by_key(
        audits.find_duplicate_charges(charges_df), "payment_key", "earlier_key"
    ) == {"again": "first"}


def test_unassigned_initiation_matches_only_payment_without_initiation(spark):
    raw_df = make_raw_payments_df(
        spark,
        interaction("half", payment_id=None, action="initiation"),
        interaction(
            "abandoned", payment_id=None, action="initiation", created_at=at(hours=-2)
        ),
        interaction("whole", action="initiation", created_at=at(seconds=1)),
        interaction("headless", created_at=at(seconds=2)),
    )
    matches = collect_by_key(
        audits.find_missed_backfills(stg_payments(raw_df)),
        "payment_key",
        "likely_payment_key",
    )
    assert matches == {"unassigned_half": "headless", "unassigned_abandoned": None}


def test_payment_matches_only_nearest_initiation(spark):
    initiations = [
        interaction(
            str(n), payment_id=None, action="initiation", created_at=at(minutes=n)
        )
        for n in (0, 30)
    ]
    staged_df = stg_payments(
        make_raw_payments_df(
            spark, *initiations, interaction("headless", created_at=at(minutes=31))
        )
    )
    matches = collect_by_key(
        audits.find_missed_backfills(staged_df), "payment_key", "likely_payment_key"
    )
    assert matches == {"unassigned_0": None, "unassigned_30": "headless"}


@pytest.fixture
def ledger(spark):
    return payments(
        spark,
        interaction("a", amount_usd=0.1),
        interaction("b", amount_usd=0.2, created_at=at(days=2)),
        interaction("c", status="refunded"),
        interaction("d", status="failed", payment_policy="pay_later"),
    )


def test_revenue_is_exact_excludes_refunds_and_is_averaged_over_all_attempts(ledger):
    assert values(metrics.query_metrics(ledger)) == [
        (Decimal("0.3"), 4, 1, 0.075, 0.25)
    ]


def test_filter_applies_to_numerator_and_denominator(ledger):
    assert values(
        metrics.query_metrics(
            ledger, ["avg_payment_value"], where="final_status = 'succeeded'"
        )
    ) == [0.15]


def test_revenue_is_null_for_group_without_successful_payments(ledger):
    revenue_df = metrics.query_metrics(ledger, ["total_revenue"], by=["payment_policy"])
    assert dict(values(revenue_df)) == {"pay_now": Decimal("0.3"), "pay_later": None}


def test_rejects_unknown_metrics_and_dimensions(ledger):
    with pytest.raises(ValueError, match="Unknown metric 'margin'"):
        metrics.query_metrics(ledger, ["margin"])
    with pytest.raises(ValueError, match="Unknown dimension 'amount_usd'"):
        metrics.query_metrics(ledger, by=["amount_usd"])
