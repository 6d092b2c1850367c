"""Integration tests for jobs that read the output of upstream jobs, run in scheduler order."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.messy_tables import write_empty_tables
from tests.rows import (
    make_arrow_table,
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    event,
    interaction,
    sighting,
    values,
)
from tests.stops import stopped_after, stopped_while_swapping_days
from wayledger.cli import main
from wayledger.payments.warehouse import Warehouse
from wayledger.plans.catalog import JOBS
from wayledger.sources.event_feed import FeedIngest
from wayledger.sources.raw import RAW_SCHEMAS


class PipelineHarness:
    """Runs jobs against an initially empty raw layer and a shared output directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.raw = write_empty_tables(base_dir)
        self.out = f"{base_dir}/out"

    def put(self, table_name: str, *rows) -> None:
        pq.write_table(
            make_arrow_table(RAW_SCHEMAS[table_name], rows),
            f"{self.raw}/{table_name}.parquet",
        )

    def feed(self, *events: dict) -> None:
        lines = (json.dumps(row, default=datetime.isoformat) for row in events)
        self.put(
            "event_feed",
            *(
                (line_no, "feed.jsonl", at(days=30), line)
                for line_no, line in enumerate(lines)
            ),
        )

    def run(self, job_name: str, **options):
        return JOBS[job_name](self.spark, self.raw, self.out, **options)

    def ask(self, job_name: str, **options):
        return JOBS[job_name](self.spark, self.raw, **options)


@pytest.fixture
def site(spark, tmp_path) -> PipelineHarness:
    return PipelineHarness(spark, tmp_path)


@pytest.fixture
def bookings(site) -> PipelineHarness:
    requests = (
        event(booking_id, ">requested", entity_id=booking_id)
        for booking_id in ("fed", "stale", "closed")
    )
    # The malformed payload is synthetic test data.
    site.put(
        "bi_events",
        *requests,
        event("rejected", "requested>approved", entity_id="stale", payload="{"),
    )
    site.feed(
        event("late", "requested>approved", entity_id="fed", occurred_at=at(days=1))
    )
    site.put(
        "raw_reservations",
        *(
            sighting(1, "approved", reservation_id=booking_id)
            for booking_id in ("fed", "stale", "unseen")
        ),
    )
    return site


def test_daily_event_run_repairs_stored_log_idempotently(bookings):
    repaired_at = at(days=1, milliseconds=1)
    columns = ("outcome_before", "was_repaired", "status_since", "outcome_after")
    with stopped_after(FeedIngest, "ingest"):
        bookings.run("event_log_daily_run")
    assert collect_by_key(
        bookings.run("event_log_daily_run"), "reservation_id", *columns
    ) == {
        "fed": ("match", False, at(days=1), "match"),
        "stale": ("mismatch", True, repaired_at, "match"),
        "unseen": ("missing_in_log", True, repaired_at, "match"),
        "closed": ("missing_in_source", False, at(), "missing_in_source"),
    }
    files_before = list_data_files(f"{bookings.out}/event_log")
    assert not any(values(bookings.run("event_log_daily_run"), "was_repaired"))
    assert list_data_files(f"{bookings.out}/event_log") == files_before
    assert values(
        bookings.spark.read.parquet(f"{bookings.out}/booking_mismatches"),
        "reservation_id",
    ) == ["stale"]


def test_analysis_jobs_read_stored_log_with_partition_pruning(bookings):
    with pytest.raises(FileNotFoundError):
        bookings.ask("journey_funnel", log_dir=bookings.out)
    bookings.run("event_log_ingest")
    bookings.run("state_forward_repair")
    outcomes = collect_multiset(
        bookings.run("booking_state_reconcile", log_dir=bookings.out), "outcome"
    )
    assert outcomes == {"match": 3, "missing_in_source": 1}

    first_day_df = bookings.ask("event_dedup", log_dir=bookings.out, last_day=day(0))
    assert {Path(path).parent.name for path in first_day_df.inputFiles()} == {
        f"event_date={day(0)}"
    }
    assert collect_multiset(first_day_df) == collect_multiset(
        bookings.ask("event_dedup")
    )
    cli_args = [
        "--log-dir",
        bookings.out,
        "--first-day",
        str(day(1)),
        "--save",
        f"{bookings.out}/saved",
    ]
    assert main(["entity_current_state", bookings.raw, *cli_args]) == 0
    assert collect_multiset(
        bookings.spark.read.parquet(f"{bookings.out}/saved"), "current_status"
    ) == {"approved": 3}


def test_marts_recompute_only_periods_affected_by_feed(site):
    # Day 0 is a Saturday, so day 2 starts a new week.
    search = event(
        "search",
        event_name="search_performed",
        correlation_id="flow",
        payload='{"city": "Oslo"}',
    )
    replay = search | {"occurred_at": at(days=1), "received_at": at(days=9)}
    charge = event(
        "charge",
        event_name="payment_charged",
        occurred_at=at(days=2),
        payload='{"amount_usd": 5}',
    )
    site.put("bi_events", search, search, replay, charge, charge)
    site.put("payload_registry", ("search_performed", 1, "city", "string", True))
    site.run("event_marts_refresh")
    for path in Path(site.out, "event_log", f"event_date={day(2)}").glob("*.parquet"):
        path.write_text("unreadable, so opening it fails the test")

    site.feed(
        event("booking", ">initialized", correlation_id="flow", occurred_at=at(hours=1))
    )
    with stopped_after(FeedIngest, "ingest"):
        site.run("event_marts_refresh")
    assert sorted(values(site.run("event_marts_refresh"))) == [
        ("day", day(0), 3, 2, 0, 1, None, 1, 1, 0, 0, True),
        ("day", day(1), 1, 1, 1, 0, None, 1, 0, 0, 0, False),
        ("day", day(2), 2, 1, 0, 1, Decimal(5), 0, 0, 0, 0, False),
        ("week", day(-5), 4, 2, 0, 1, None, 1, 1, 0, 0, True),
        ("week", day(2), 2, 1, 0, 1, Decimal(5), 0, 0, 0, 0, False),
    ]
    site.put("payload_registry")
    backfill_df = site.run(
        "event_marts_refresh", first_day=day(1), last_day=day(1)
    ).orderBy("grain", "period_start")
    assert values(backfill_df, "bad_payload_events") == [1, 1, 1, 2, 1]


def test_metrics_history_preserves_published_metrics_per_run(site, caplog):
    refund = interaction(
        "a", status="refunded", updated_at=at(days=1), extract_date=day(1)
    )
    too_old = interaction("c", created_at=at(days=-5), extract_date=day(2))
    site.put("raw_payments", interaction("a"), interaction("b", amount_usd=20.0))
    site.put("raw_payment_updates", refund, too_old)
    with stopped_after(Warehouse, "publish_facts", calls=2):
        site.run("warehouse_metrics_history")
    site.put("raw_payment_updates", refund, refund, too_old)
    for _ in range(2):
        runs = collect_by_key(
            site.run("warehouse_metrics_history"),
            "run_no",
            "extract_date",
            "total_revenue",
            "payment_count",
        )
        assert runs == {0: (None, 120, 2), 1: (day(1), 20, 2), 2: (day(2), 20, 2)}
    assert "merged with 1 rows but now has 2" in caplog.text
    assert values(site.ask("payment_metrics_overall"), "total_revenue") == [120]
    assert values(
        site.ask("payment_metrics_overall", warehouse_dir=site.out), "total_revenue"
    ) == [20]


def test_resync_applies_deletes_and_missed_changes_after_interruption(site):
    failure = interaction("failure", status="failed")
    retry = interaction("retry", created_at=at(days=1))
    edited, same_payment_rows = interaction("edited", created_at=at(days=3)), [
        interaction(n, payment_id="halved") for n in "12"
    ]
    same_payment_rows = [row | {"created_at": at(days=4)} for row in same_payment_rows]
    site.put("raw_payments", failure, retry, edited, *same_payment_rows)
    backdated = edited | {"amount_usd": 60.0, "updated_at": at()}
    site.put(
        "raw_payments_reextract",
        retry,
        backdated,
        same_payment_rows[1],
        interaction("new", created_at=None),
    )
    deleted = collect_by_key(
        site.run("source_delete_detection"), "payment_event_id", "whole_payment_deleted"
    )
    assert deleted == {"failure": True, "1": False}

    files_before = list_data_files(f"{site.out}/stg_payments")
    with stopped_while_swapping_days():
        site.run("warehouse_source_resync")
    changes = sorted(values(site.run("warehouse_source_resync")))
    assert changes == [
        ("edited", "changed", "amount_usd,resolved_at", "succeeded", "succeeded", -40),
        ("failure", "removed", None, "failed", None, 0),
        ("new", "added", None, None, "succeeded", 100),
        (
            "retry",
            "changed",
            "had_failed_attempt_prior_24h",
            "succeeded",
            "succeeded",
            0,
        ),
    ]
    unchanged_files = files_before & list_data_files(f"{site.out}/stg_payments")
    assert {path.split("/")[0] for path in unchanged_files} == {
        f"created_date={day(1)}"
    }
    assert site.run("warehouse_source_resync").isEmpty()
    assert (
        sorted(values(site.spark.read.parquet(f"{site.out}/resync_changes"))) == changes
    )


def test_reservation_balance_is_latest_amount_minus_amount_paid(site):
    site.put(
        "raw_reservations",
        sighting(0, "pending"),
        sighting(1, "approved", amount_usd=250.0, company_id="zenith"),
    )
    matched_payments = (
        interaction(status, status=status)
        for status in ("succeeded", "failed", "refunded")
    )
    unmatched_payments = interaction("x", reservation_id="unseen"), interaction(
        "y", reservation_id=None
    )
    site.put("raw_payments", *matched_payments, *unmatched_payments)
    assert sorted(values(site.run("fct_reservations_build"))) == [
        ("trip", "acme", day(1), "approved", 250, 3, 1, 100, 100, 150),
        ("unseen", None, None, None, None, 1, 0, 100, 0, None),
    ]
