"""Tests for PII tokenization and erasure. All personal data here is synthetic."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force import read_rows
from tests.rows import (
    at,
    collect_multiset,
    list_data_files,
    event,
    events,
    make_df,
    collect_records,
    values,
)
from tests.stops import stopped_while_swapping_days
from wayledger import scratch
from wayledger.events.privacy import (
    PII_FIELDS,
    erase_subjects,
    find_pii_leak_sources,
    tokenize_pii,
)
from wayledger.plans.events.jobs import subject_erasure_rewrite
from wayledger.schemas import EVENT_FEED, USERS
from wayledger.sources.event_feed import FeedIngest
from wayledger.sources.event_log import EventLog

RETAINED_FIELD_JSON = '"kept" : {"email": "nested, \\"}", "n": [1.250, 1e400, 0.1234567890123456789012345678901234567890123]}'
PII_PAYLOAD = (
    ' {"EMAIL": "someone@example.invalid", '
    + RETAINED_FIELD_JSON
    + ',\n"ph\\u006fne": null, "EMAIL": {}}'
)
SCRUBBED_PAYLOAD = "{" + RETAINED_FIELD_JSON + "}"


@pytest.fixture
def users(spark):
    return make_df(
        spark,
        USERS,
        [{"user_id": "forgotten", "erasure_requested_at": at()}, {"user_id": "stays"}],
    )


@pytest.fixture
def log(spark, folder) -> EventLog:
    event_log = EventLog(spark, folder)
    subject_event = event("subject", subject_user_id="forgotten", payload=PII_PAYLOAD)
    rows = [
        subject_event,
        subject_event,
        event(
            "entity",
            entity_type="user",
            entity_id="forgotten",
            payload='{"full_name": 1, "note": null}',
        ),
        event("clean", subject_user_id="forgotten", payload='{ "note": "email" }'),
        event(
            "other day",
            subject_user_id="stays",
            entity_id="forgotten",
            payload=PII_PAYLOAD,
            occurred_at=at(days=1),
        ),
    ]
    event_log.start_from(events(spark, *rows))
    return event_log


ERASED_LOG = {
    ("subject", SCRUBBED_PAYLOAD): 2,
    ("entity", '{"note": null}'): 1,
    ("clean", '{ "note": "email" }'): 1,
    ("other day", PII_PAYLOAD): 1,
}


def test_tokenization_uses_salted_hashes_and_preserves_nulls(spark):
    pii_df = make_df(
        spark, "full_name string, email string, phone string", [("Zoë ", "", None)]
    )
    name_hash, empty_hash = (
        hashlib.sha256(f"pepper{value}".encode()).hexdigest() for value in ("Zoë ", "")
    )
    ((*tokens, payload),) = values(tokenize_pii(pii_df, "pepper"))
    assert tokens == [name_hash, empty_hash, None]
    assert json.loads(payload) == {"full_name": name_hash, "email": empty_hash}


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    log, users, folder
):
    files_before = list_data_files(f"{folder}/event_log")
    changed_df = erase_subjects(log, users)
    assert collect_multiset(changed_df, "event_id", "removed_fields") == {
        ("subject", "email,phone"): 2,
        ("entity", "full_name"): 1,
    }
    assert collect_multiset(log.read_all(), "event_id", "payload") == ERASED_LOG

    files_after = list_data_files(f"{folder}/event_log")
    assert {name.split("/")[0] for name in files_before & files_after} == {
        "event_date=2026-03-08"
    }
    assert erase_subjects(log, users).isEmpty()
    assert list_data_files(f"{folder}/event_log") == files_after


def test_reloading_deliveries_does_not_restore_erased_fields(spark, log, users):
    original_rows = collect_records(log.read_all())
    erase_subjects(log, users)
    log.append(
        events(
            spark, *original_rows, event("new", payload="1"), event("new", payload="2")
        )
    )
    assert collect_multiset(log.read_all(), "event_id", "payload") == ERASED_LOG | {
        ("new", "1"): 1,
        ("new", "2"): 1,
    }


def test_interrupted_erasure_recovers_without_data_loss(log, users):
    with stopped_while_swapping_days():
        erase_subjects(log, users)
    erase_subjects(log, users)
    assert collect_multiset(log.read_all(), "event_id", "payload") == ERASED_LOG


def test_no_file_retains_erased_value_after_interruption_and_second_erasure(
    spark, log, users, folder, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{folder}/scratch")
    pii_event = event(
        "fed", subject_user_id="later", payload={"email": "later@example.invalid"}
    )
    line = json.dumps(pii_event, default=lambda ts: ts.isoformat())
    FeedIngest(spark, folder).ingest(
        make_df(spark, EVENT_FEED, [(1, "feed.jsonl", at(), line)])
    )
    with stopped_while_swapping_days():
        erase_subjects(log, users)
    erase_subjects(log, users)
    assert (
        erase_subjects(
            log,
            make_df(spark, USERS, [{"user_id": "later", "erasure_requested_at": at()}]),
        ).count()
        == 1
    )

    contents = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(folder).rglob("*.parquet")
        ]
    )
    assert "fed" in contents and "later@example.invalid" not in contents


def test_pii_leak_report_counts_subject_and_entity_users(spark):
    leak_fields = {"payload": '{"Phone": 1}', "subject_user_id": "traveler"}
    user_entity = {"entity_type": "user", "entity_id": "colleague"}
    events_df = events(
        spark,
        event("a", **leak_fields),
        event("b", **leak_fields, **user_entity),
        event("c", payload='{"note": "phone"}'),
    )
    assert values(
        find_pii_leak_sources(events_df), "field_name", "deliveries", "subjects"
    ) == [("phone", 2, 2)]


@pytest.mark.parametrize("tables", ["sample_dir", "messy_dir", "empty_dir"])
def test_erasure_matches_brute_force(request, spark, tables):
    def parse_fields(payload: str | None) -> dict:
        try:
            parsed = json.loads(payload or "", parse_int=float)
        except ValueError:
            return {}
        return parsed if isinstance(parsed, dict) else {}

    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    erased_user_ids = {
        user["user_id"]
        for user in read_rows(data_dir, "app_users")
        if user["erasure_requested_at"]
    }
    for row in read_rows(data_dir, "bi_events"):
        fields = parse_fields(row["payload"])
        removed_fields = ",".join(
            sorted({name.lower() for name in fields} & set(PII_FIELDS))
        )
        subject_ids = {
            row["subject_user_id"],
            row["entity_id"] if row["entity_type"] == "user" else None,
        }
        if removed_fields and subject_ids & erased_user_ids:
            retained_fields = {
                name: value
                for name, value in fields.items()
                if name.lower() not in PII_FIELDS
            }
            expected[
                row["event_id"],
                row["received_at"],
                removed_fields,
                json.dumps(retained_fields, sort_keys=True),
            ] += 1

    changed_rows = values(subject_erasure_rewrite(spark, data_dir).drop("occurred_at"))
    assert (
        Counter(
            (*row, json.dumps(parse_fields(payload), sort_keys=True))
            for *row, payload in changed_rows
        )
        == expected
    )
