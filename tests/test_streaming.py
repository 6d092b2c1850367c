"""Micro-batch tests for the streaming jobs. Each delivery is processed by restarting from the checkpoint."""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.rows import (
    make_arrow_table,
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    event,
    make_df,
    interaction,
    make_raw_payments_df,
    values,
)
from tests.stops import stopped_after, stopped_while_swapping_days
from wayledger.plans.catalog import JOBS
from wayledger.schemas import EVENT_FEED, EVENTS, LONG, RAW_PAYMENTS, schema_of
from wayledger.sources.landing import replay_table, read_parquet_stream
from wayledger.sources.raw import RawLayer
from wayledger.streaming import alerts, events, payments
from wayledger.streaming.batch_log import BatchLog


class StreamFeeder:
    """Writes rows to the landing directory as one file and runs the job on all available input."""

    def __init__(self, job, schema=EVENTS):
        self.job = job
        self.schema = schema
        self.landing = f"{job.folder}/landing"

    def stream(self):
        return read_parquet_stream(self.job.spark, self.landing, self.schema)

    def deliver(self, *rows):
        make_df(self.job.spark, self.schema, rows).coalesce(1).write.mode(
            "append"
        ).parquet(self.landing)
        return self.resume()

    def deliver_twice(self, *rows):
        """Simulate a failure after the batch is written but before it is committed, so Spark reprocesses it."""
        with stopped_after(type(self.job), "write_batch"):
            self.deliver(*rows)
        return self.resume()

    def resume(self):
        self.job.catch_up(self.stream())
        return self.job.result()


def make_heartbeat_event(**offset) -> dict:
    """Build an unrelated event that advances the stream's event time."""
    return event(
        f"tick {offset}",
        ">initialized",
        entity_id=f"tick {offset}",
        occurred_at=at(**offset),
    )


@pytest.mark.parametrize(
    "files, max_batch_bytes, batches", [(1, 2**30, 3), (9, 2**30, 3), (9, 1, 9)]
)
def test_replay_table_streams_all_rows_in_multiple_batches(
    spark, messy_dir, folder, set_setting, files, max_batch_bytes, batches
):
    set_setting("spark.sql.files.minPartitionNum", files * 2)
    raw, batch_sizes = RawLayer(spark, folder), []
    RawLayer(spark, messy_dir).read("bi_events").repartition(files).write.parquet(
        raw.path("bi_events")
    )
    stream = replay_table(
        raw, "bi_events", f"{folder}/landing", max_batch_bytes=max_batch_bytes
    )
    writer = stream.writeStream.trigger(availableNow=True).foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).start().awaitTermination()
    assert (
        len(batch_sizes) == batches
        and sum(batch_sizes) == raw.read("bi_events").count()
    )


def test_stream_matches_batch_job_as_source_table_grows(spark, folder):
    def write_file(file_number: int, num_rows: int) -> None:
        rows = [
            event(f"{file_number}-{n}", ">requested", entity_id=f"{file_number}-{n}")
            for n in range(num_rows)
        ]
        pq.write_table(
            make_arrow_table(EVENTS, rows),
            f"{folder}/bi_events.parquet/{file_number}.parquet",
        )

    Path(folder, "bi_events.parquet").mkdir()
    for new_files in ([1], [2], [3, 4, 5], []):
        for file_number in new_files:
            write_file(file_number, num_rows=6)
        streamed_df = JOBS["stream_current_state"](spark, folder, f"{folder}/out").drop(
            "last_event_id"
        )
        assert collect_multiset(streamed_df) == collect_multiset(
            JOBS["entity_current_state"](spark, folder)
        )
    write_file(1, num_rows=12)
    with pytest.raises(ValueError, match="has changed since it was streamed"):
        JOBS["stream_current_state"](spark, folder, f"{folder}/out")


def test_batch_log_compacts_directories_and_overwrites_retried_batches(spark, folder):
    log = BatchLog(spark, folder, schema_of(id=LONG, version=LONG), ["id"])
    for batch_id in range(20):
        if batch_id in (2, 15):
            log.write(batch_id, spark.range(100, 105).selectExpr("id", "id AS version"))
            assert log.before(batch_id).count() == 2 * batch_id
        log.write(
            batch_id,
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id}L AS version"
            ),
        )
    assert sorted(values(log.read(), "batch_id", "id")) == [
        (n, n + step) for n in range(20) for step in (0, 1)
    ]
    assert collect_by_key(log.latest(), "id", "version") == {
        n: min(n, 19) for n in range(21)
    }
    assert len(list(Path(folder).iterdir())) == 7


def test_dedup_does_not_read_stored_events_for_new_events_or_replays(spark, folder):
    feeder = StreamFeeder(events.EventDedupStream(spark, folder))
    feeder.deliver(event("old"))
    (stored_file,) = list_data_files(f"{folder}/events")
    Path(folder, "events", stored_file).write_text(
        "unreadable, so opening it fails the test"
    )
    feeder.deliver(event("old", received_at=None), event("new", occurred_at=at(days=1)))
    assert values(feeder.job.events.read_days([str(day(1))]), "event_id") == ["new"]
    assert len(list_data_files(f"{folder}/events")) == 2


def test_replay_table_raises_on_missing_table(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        replay_table(RawLayer(spark, folder), "bi_events", f"{folder}/landing")


def test_feed_ingest_is_idempotent_on_batch_retry(spark, folder):
    feeder = StreamFeeder(events.FeedIngestStream(spark, folder), EVENT_FEED)
    line = json.dumps(event("e"), default=lambda timestamp: timestamp.isoformat())
    feeder.deliver((2, "first", at(), line))
    stored_df = feeder.deliver_twice(
        (1, "second", at(), line), (3, "second", at(), line), (4, "second", at(), None)
    )
    assert collect_by_key(stored_df, "line_id", "verdict") == {
        1: "appended",
        2: "appended",
        3: "appended",
        4: "malformed",
    }


def test_dedup_ignores_replays_and_upserts_earlier_delivery_with_different_content(
    spark, folder
):
    feeder = StreamFeeder(events.EventDedupStream(spark, folder))
    feeder.deliver_twice(
        event("a"), event("a"), event("b", payload="replay", occurred_at=at(days=1))
    )
    files_before = list_data_files(f"{folder}/events")
    feeder.deliver(
        event("a", received_at=at(days=60), payload="replay"),
        event("a", received_at=None),
    )
    assert list_data_files(f"{folder}/events") == files_before

    with stopped_while_swapping_days():
        feeder.deliver(
            event("b", payload="original"),
            event("a", received_at=at(), payload="replay"),
            event("c"),
        )
    assert collect_by_key(feeder.resume(), "event_id", "payload") == {
        "a": None,
        "b": "original",
        "c": None,
    }


def test_dedup_emits_receipts_only_for_known_events(spark, folder, monkeypatch):
    job = events.EventDedupStream(spark, folder)
    row_counts = []
    original_stored = job.stored
    feeder = StreamFeeder(job)

    def store_and_count(batch_df):
        stored_df = original_stored(batch_df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(job, "stored", store_and_count)
    feeder.deliver(event("a"), event("b"))
    assert collect_multiset(
        feeder.deliver(event("a"), event("c"), event("d")), "event_id"
    ) == dict.fromkeys("abcd", 1)
    assert row_counts == [2, 3 + 1]


def test_dedup_handles_null_ids_blank_rows_and_empty_batches(spark, folder):
    feeder = StreamFeeder(events.EventDedupStream(spark, folder))
    blank_row = {"event_id": "blank"}
    assert feeder.deliver().isEmpty()
    feeder.deliver(
        blank_row,
        blank_row,
        event(None),
        event("a", payload="replay"),
        event("b", payload="replay"),
    )
    stored_df = feeder.deliver(
        blank_row,
        event(None, received_at=None, payload=""),
        {"event_id": "a"},
        event("b"),
    )
    assert collect_by_key(stored_df, "event_id", "payload") == {
        "blank": None,
        "a": None,
        "b": "replay",
    }
    with stopped_after(type(feeder.job.events), "append"):
        feeder.deliver(
            blank_row,
            event("a", payload="replay"),
            event("b", received_at=None, payload=""),
        )
    assert collect_by_key(feeder.resume(), "event_id", "payload") == {
        "blank": None,
        "a": None,
        "b": "",
    }


def test_late_older_event_does_not_overwrite_current_state(spark, folder):
    feeder = StreamFeeder(events.CurrentStateStream(spark, folder))
    feeder.deliver(event("2", "requested>approved", occurred_at=at(days=40)))
    states_df = feeder.deliver_twice(
        event("1", ">requested"), event("0", ">requested", entity_id="ancient")
    )
    assert collect_by_key(states_df, "entity_id", "current_status") == {
        "trip": "approved",
        "ancient": "requested",
    }


def test_hourly_windows_include_late_rows_without_double_counting(spark, folder):
    feeder = StreamFeeder(events.HourlyLagStream(spark, folder))
    feeder.deliver(
        event("a"),
        event("far", occurred_at=at(days=40)),
        event("untimed", received_at=None),
    )
    hourly_df = feeder.deliver_twice(
        event("a", received_at=at(minutes=5)), event("b", received_at=at(minutes=59))
    )
    assert collect_by_key(
        hourly_df, "window_start", "deliveries", "late_deliveries"
    ) == {at(): (3, 1), at(days=40): (1, 0)}


def test_charge_joins_to_booking_once_regardless_of_arrival_order(spark, folder):
    def charge(event_id: str, **offset) -> dict:
        payload = '{"reservation_id": "trip"}'
        return event(
            event_id,
            event_name="payment_charged",
            payload=payload,
            occurred_at=at(**offset),
        )

    feeder = StreamFeeder(events.ChargeLinkStream(spark, folder))
    booking_event = event("made", ">initialized")
    assert feeder.deliver(
        charge("early bird", hours=168), charge("too late", hours=168, milliseconds=1)
    ).isEmpty()
    feeder.deliver_twice(
        booking_event, charge("same batch"), charge("before booking", milliseconds=-1)
    )
    matches_df = feeder.deliver(
        booking_event, charge("same batch"), charge("straggler", hours=1)
    )
    assert collect_multiset(matches_df, "charge_event_id") == {
        "early bird": 1,
        "same batch": 1,
        "straggler": 1,
    }


def test_gap_alert_is_raised_after_wait_and_withdrawn_when_missing_event_arrives(
    spark, folder
):
    job = alerts.ChainGapAlerts(spark, folder, wait=timedelta(hours=2))
    feeder = StreamFeeder(job)
    assert feeder.deliver(
        event("1", ">requested"),
        event("3", "approved>completed", occurred_at=at(hours=1)),
    ).isEmpty()
    assert values(feeder.deliver_twice(make_heartbeat_event(hours=4)), "event_id") == [
        "3"
    ]
    assert feeder.deliver(
        event("2", "requested>approved", occurred_at=at(minutes=1))
    ).isEmpty()
    assert values(job.alerts.read().orderBy("batch_id"), "alert_state") == [
        "waiting",
        "raised",
        "withdrawn",
    ]


def test_late_event_reprocesses_only_adjacent_days(spark, folder, monkeypatch):
    job = alerts.ChainGapAlerts(spark, folder, wait=timedelta(0))
    row_counts = []
    original_findings = job.findings
    feeder = StreamFeeder(job)
    monkeypatch.setattr(
        job,
        "findings",
        lambda deliveries_df: row_counts.append(deliveries_df.count())
        or original_findings(deliveries_df),
    )
    chain = [
        event(f"{n:02}", f"s{n}>s{n + 1}", occurred_at=at(days=3 * n))
        for n in range(40)
    ]
    assert set(
        values(feeder.deliver(*chain[:10], *chain[11:20], *chain[21:]), "event_id")
    ) == {"11", "21"}
    assert values(feeder.deliver(chain[10]), "event_id") == ["21"]
    assert row_counts == [38, 5]

    # An earlier delivery moves the event to the start of the chain, leaving its original day empty.
    backdated_event = chain[30] | {"occurred_at": at(days=-1), "received_at": None}
    assert set(values(feeder.deliver(backdated_event), "event_id")) == {
        "00",
        "21",
        "31",
    }


def test_drain_raises_waiting_gap_alerts_once_and_they_stay_raised(spark, folder):
    job = alerts.ChainGapAlerts(spark, folder, wait=timedelta(days=365))
    feeder = StreamFeeder(job)
    feeder.deliver(event("1", ">requested"), event("3", "approved>completed"))
    for _ in range(2):
        assert values(job.drain(feeder.stream()), "event_id") == ["3"]
    assert values(feeder.deliver(event("4", "completed>archived")), "event_id") == ["3"]
    assert collect_multiset(job.alerts.read(), "alert_state") == {
        "waiting": 1,
        "raised": 1,
    }


def test_earlier_delivery_for_another_entity_removes_event_from_original_chain(
    spark, folder
):
    feeder = StreamFeeder(alerts.ChainGapAlerts(spark, folder, wait=timedelta(0)))
    chain = [
        event("1", ">requested"),
        event("2", "requested>approved"),
        event("3", "approved>completed"),
    ]
    assert feeder.deliver(*chain, make_heartbeat_event(hours=1)).isEmpty()
    assert values(
        feeder.deliver(chain[1] | {"entity_id": "other", "received_at": None}),
        "event_id",
    ) == ["3"]


@pytest.mark.parametrize("kind", [alerts.ChainGapAlerts, alerts.ApprovalTimeoutAlerts])
def test_alerts_read_each_delivery_once(spark, folder, kind):
    feeder = StreamFeeder(kind(spark, folder))
    rows = [event("1", ">requested"), event("3", "approved>completed")]
    make_df(spark, EVENTS, rows).write.parquet(feeder.landing)
    query = feeder.job.start(feeder.stream(), availableNow=True)
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)


def test_gap_alerts_handle_null_keys_duplicate_ids_and_empty_batches(spark, folder):
    feeder = StreamFeeder(alerts.ChainGapAlerts(spark, folder, wait=timedelta(0)))
    assert feeder.deliver(
        event("view"), event("test", ">requested", environment=None)
    ).isEmpty()
    transitions = {
        "1": ">requested",
        None: "requested>approved",
        "3": "approved>completed",
    }
    first_event, null_id_event, last_event = (
        event(event_id, transition, entity_id=None, occurred_at=at(minutes=n))
        for n, (event_id, transition) in enumerate(transitions.items())
    )
    null_time_event = event("untimed", "requested>approved", entity_id="other") | {
        "occurred_at": None
    }
    assert feeder.deliver(
        first_event, first_event, null_id_event, last_event, last_event, null_time_event
    ).isEmpty()
    # The replay leaves the history unchanged, but its timestamp still advances the stream's event time.
    replayed_event = first_event | {
        "occurred_at": at(hours=1),
        "received_at": at(hours=1),
    }
    gaps_df = feeder.deliver_twice(replayed_event, last_event | {"received_at": None})
    assert values(gaps_df, "event_id", "entity_id", "expected_previous_status") == [
        ("3", None, "requested")
    ]


def test_days_with_only_replays_do_not_hide_previous_event(spark, folder):
    feeder = StreamFeeder(alerts.ChainGapAlerts(spark, folder, wait=timedelta(0)))
    first_event = event("1", ">requested")
    replays = [event("1", ">requested", occurred_at=at(days=n)) for n in (1, 2, 3)]
    assert feeder.deliver(first_event, *replays, make_heartbeat_event(days=9)).isEmpty()
    assert values(
        feeder.deliver(event("3", "approved>completed", occurred_at=at(days=4))),
        "event_id",
    ) == ["3"]


def test_timeout_alert_fires_on_event_time_and_updates_when_decision_arrives(
    spark, folder
):
    feeder = StreamFeeder(alerts.ApprovalTimeoutAlerts(spark, folder))
    requests = [
        event(name, ">requested", entity_id=name)
        for name in ("timely", "slow", "silent")
    ]
    assert feeder.deliver(
        *requests,
        make_heartbeat_event(hours=24),
        make_heartbeat_event(days=5) | {"entity_type": "payment"},
    ).isEmpty()
    assert feeder.deliver(make_heartbeat_event(hours=24, milliseconds=1)).count() == 3
    active_alerts_df = feeder.deliver(
        event("a", "requested>approved", entity_id="timely", occurred_at=at(hours=24)),
        event("b", "requested>approved", entity_id="slow", occurred_at=at(hours=30)),
    )
    assert collect_by_key(active_alerts_df, "reservation_id", "decided_at") == {
        "slow": at(hours=30),
        "silent": None,
    }


def test_timeout_alerts_store_and_evaluate_only_booking_history(
    spark, folder, monkeypatch
):
    job = alerts.ApprovalTimeoutAlerts(spark, folder)
    evaluated_ids = []
    original_findings = job.findings
    monkeypatch.setattr(
        job,
        "findings",
        lambda deliveries_df: evaluated_ids.extend(values(deliveries_df, "event_id"))
        or original_findings(deliveries_df),
    )
    non_booking_events = [
        event("paid", ">requested", entity_type="payment"),
        event("untyped", ">requested", entity_type=None),
    ]
    StreamFeeder(job).deliver(event("asked", ">requested"), *non_booking_events)
    assert evaluated_ids == values(job.history.read(), "event_id") == ["asked"]


@pytest.mark.parametrize("other_type", ["payment", None])
def test_timeout_alerts_use_earliest_delivery_across_entity_types(
    spark, folder, other_type
):
    feeder = StreamFeeder(alerts.ApprovalTimeoutAlerts(spark, folder))
    removed_event, added_event, excluded_event = (
        event(name, ">requested", entity_id=name)
        for name in ("leaves", "joins", "never")
    )
    non_booking = {"entity_type": other_type}
    earlier_delivery = {"received_at": None}
    active_alerts_df = feeder.deliver(
        removed_event,
        removed_event,
        added_event | non_booking,
        excluded_event | non_booking | earlier_delivery,
        make_heartbeat_event(days=2),
    )
    assert values(active_alerts_df, "event_id") == ["leaves"]
    assert values(
        feeder.deliver(
            removed_event | non_booking | earlier_delivery,
            added_event | earlier_delivery,
            excluded_event,
        ),
        "event_id",
    ) == ["joins"]


def test_payment_upsert_applies_late_changes_and_ignores_stale_versions(spark, folder):
    job = payments.PaymentUpsertStream(spark, folder)
    job.seed(make_raw_payments_df(spark, interaction("kept", created_at=at(days=50))))
    files_before = list_data_files(f"{folder}/stg_payments")
    feeder = StreamFeeder(job, RAW_PAYMENTS)
    feeder.deliver(interaction("late", status="refunded", updated_at=at(hours=1)))
    staged_df = feeder.deliver_twice(
        interaction("late"), interaction("kept", status="failed")
    )
    assert collect_by_key(staged_df, "payment_event_id", "status") == {
        "kept": "succeeded",
        "late": "refunded",
    }
    assert files_before < list_data_files(f"{folder}/stg_payments")


def test_daily_metrics_recompute_past_days_after_backfill_and_refund(spark, folder):
    job = payments.DailyMetricsStream(spark, folder)
    pending_row = interaction("start", payment_id=None, status="pending")
    succeeded_row = interaction("p", created_at=at(days=1))
    job.seed(make_raw_payments_df(spark, pending_row, succeeded_row))
    feeder = StreamFeeder(job, RAW_PAYMENTS)
    columns = ("initiated_date", "total_revenue", "payment_count")
    assert collect_by_key(job.result(), *columns) == {
        day(0): (None, 1),
        day(1): (Decimal(100), 1),
    }

    assert collect_by_key(
        feeder.deliver_twice(pending_row | {"payment_id": "p"}), *columns
    ) == {day(0): (Decimal(100), 1)}
    with stopped_while_swapping_days():
        feeder.deliver(
            succeeded_row | {"status": "refunded", "updated_at": at(days=9)},
            interaction("q", amount_usd=0.0),
        )
    assert collect_by_key(feeder.resume(), *columns) == {day(0): (Decimal(0), 2)}
