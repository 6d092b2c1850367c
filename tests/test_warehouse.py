"""Tests for the payment warehouse's incremental loads and data quality checks."""

import pytest

from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    make_df,
    interaction,
    make_raw_payments_df,
    sighting,
    make_raw_reservations_df,
    values,
)
from tests.stops import stopped_after, stopped_while_swapping_days
from wayledger.operators import checks
from wayledger.payments.facts import PRIOR_FAILURE_FLAG
from wayledger.payments.staging import merge_extract, staged_after_extracts
from wayledger.payments.warehouse import Warehouse
from wayledger.schemas import RAW_PAYMENT_UPDATES
from wayledger.sources.upsert import Upsert


@pytest.fixture
def warehouse(spark, folder) -> Warehouse:
    return Warehouse(spark, folder)


def make_payment_updates_df(spark, *daily_extracts: list[dict]):
    rows = [
        row | {"extract_date": day(20 + n)}
        for n, extract in enumerate(daily_extracts)
        for row in extract
    ]
    return make_df(spark, RAW_PAYMENT_UPDATES, rows)


def test_lookback_includes_only_rows_strictly_after_cutoff(spark, warehouse):
    warehouse.refresh_staging(
        make_raw_payments_df(spark, interaction("newest", created_at=at(days=3)))
    )
    late_rows = [
        interaction("inside", updated_at=at(microseconds=1)),
        interaction("on"),
        interaction("x", updated_at=None),
    ]
    merge_extract(warehouse.staging, make_raw_payments_df(spark, *late_rows))
    assert sorted(values(warehouse.staging.rows(), "payment_event_id")) == [
        "inside",
        "newest",
    ]


@pytest.mark.parametrize(
    "stored", [None, [], [interaction("undated", updated_at=None)]]
)
def test_merges_all_rows_when_target_has_no_watermark(spark, warehouse, stored):
    if stored is not None:
        warehouse.refresh_staging(make_raw_payments_df(spark, *stored))
    extract = [
        interaction("undated", updated_at=None, status="failed"),
        interaction("old", updated_at=at(days=-99)),
    ]
    merge_extract(warehouse.staging, make_raw_payments_df(spark, *extract))
    assert collect_by_key(warehouse.staging.rows(), "payment_event_id", "status") == {
        "undated": "failed",
        "old": "succeeded",
    }


def test_backfill_and_late_failure_propagate_to_fact_table(spark, warehouse, folder):
    start_event = interaction("start", payment_id=None, status="pending")
    end_event = interaction("end", payment_id="first", created_at=at(minutes=1))
    raw_df = make_raw_payments_df(
        spark, start_event, end_event, interaction("second", created_at=at(hours=5))
    )
    updates_df = make_payment_updates_df(
        spark,
        [start_event | {"payment_id": "first"}],
        [end_event | {"status": "failed"}],
    )
    facts_df = warehouse.run_daily(
        raw_df, updates_df, make_raw_reservations_df(spark, sighting(0, "approved"))
    )

    assert collect_by_key(
        facts_df, "payment_key", "initiated_at", PRIOR_FAILURE_FLAG
    ) == {
        "first": (at(), False),
        "second": (at(hours=5), True),
    }
    assert collect_multiset(
        spark.read.parquet(f"{folder}/test_report"), "outcome", "run_ok"
    ) == {("pass", True): 25}


@pytest.mark.parametrize(
    "stop",
    [stopped_while_swapping_days, lambda: stopped_after(Upsert, "apply", calls=2)],
)
def test_interrupted_run_resumes_and_applies_each_extract_exactly_once(
    spark, warehouse, folder, stop
):
    raw_df = make_raw_payments_df(spark, interaction("a"), interaction("neighbor"))
    # The first extract advances the cutoff past some of its own rows, so a naive retry would filter them out.
    updates_df = make_payment_updates_df(
        spark,
        [
            interaction("a", status="failed"),
            interaction("b"),
            interaction("far", created_at=at(days=9)),
        ],
        [
            interaction("far", created_at=at(days=9), status="refunded"),
            interaction("too late"),
        ],
    )
    with stop():
        warehouse.update_staging(raw_df, updates_df)
    warehouse.update_staging(raw_df, updates_df)
    files_before_rerun = list_data_files(f"{folder}/stg_payments")
    warehouse.update_staging(raw_df, updates_df)

    expected = {
        "a": "failed",
        "b": "succeeded",
        "far": "refunded",
        "neighbor": "succeeded",
    }
    assert (
        collect_by_key(warehouse.staging.rows(), "payment_event_id", "status")
        == expected
    )
    assert collect_multiset(
        staged_after_extracts(raw_df, updates_df)
    ) == collect_multiset(warehouse.staging.rows())
    assert list_data_files(f"{folder}/stg_payments") == files_before_rerun


def test_build_publishes_models_and_succeeds_with_warnings(spark, warehouse):
    raw_df = make_raw_payments_df(
        spark, interaction("a"), interaction("orphan", reservation_id="unseen")
    )
    for _ in range(2):
        report_df = warehouse.build_and_test(
            raw_df, make_raw_reservations_df(spark, sighting(0, "approved"))
        )
    assert collect_multiset(report_df, "outcome", "run_ok") == {
        ("pass", True): 30,
        ("warn", True): 1,
    }
    row_counts = {
        name: spark.table(name).count()
        for name in ("stg_payments", "stg_reservations", "fct_payments")
    }
    assert row_counts == {"stg_payments": 2, "stg_reservations": 1, "fct_payments": 2}


def test_each_check_type_counts_violations(spark):
    df = make_df(
        spark,
        "id string, n int, is_current boolean",
        [
            ("a", 0, True),
            ("a", 0, True),
            ("a", 1, False),
            ("b", 5, False),
            (None, None, True),
            (None, 9, False),
        ],
    )
    expected = {
        checks.NotNull("id"): 2,
        checks.NotNull("id", where="n > 0"): 1,
        checks.AcceptedValues("id", ("a",)): 1,
        checks.AcceptedRange("n", minimum=0, maximum=5): 1,
        checks.AcceptedRange("n", minimum=0, inclusive=False): 2,
        checks.AcceptedRange("n", minimum=0): 0,
        checks.Unique("id"): 1,
        checks.Unique(("n", "is_current")): 1,
        checks.Relationship(
            "id", make_df(spark, "key string", [("b",), ("b",), (None,)]), "key"
        ): 3,
        checks.OneCurrent("id", severity="warn"): 2,
    }
    report_df = checks.quality_report("table", df, list(expected))
    assert values(report_df, "violations") == list(expected.values())
    assert values(report_df, "outcome") == ["error"] * 5 + ["pass"] + ["error"] * 3 + [
        "warn"
    ]
    assert {check: check.violations(df).count() for check in expected} == expected
