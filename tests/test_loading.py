"""Tests for CSV exports, the event feed, the event log and the raw export. Malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    event,
    events,
    make_df,
    interaction,
    make_raw_payments_df,
    values,
)
from tests.stops import stopped_after
from wayledger.plans.loading import jobs
from wayledger.schemas import EVENT_FEED, RAW_RESERVATIONS
from wayledger.sources.csv_exports import RESERVATION_EXPORT
from wayledger.sources.event_feed import FeedIngest, get_accepted_events, validate_lines
from wayledger.sources.event_log import (
    REJECTED_EVENTS_SCHEMA,
    EventLog,
    load_deliveries,
)
from wayledger.sources.export import ExportMismatchError, export_raw_table
from wayledger.sources.landing import restore_files
from wayledger.sources.tables import DatePartitionedTable, Table

HEADER = ",".join(RAW_RESERVATIONS.names)


def csv_lines(spark, lines):
    return make_df(
        spark,
        "file_name string, raw_line string",
        [("night.csv", line) for line in lines],
    )


def feed(spark, lines):
    return make_df(
        spark,
        EVENT_FEED,
        [(n, "feed.jsonl", at(days=9), line) for n, line in enumerate(lines)],
    )


def make_json_line(**overrides) -> str:
    required = {
        name: "x"
        for name in (
            "event_id",
            "event_domain",
            "event_name",
            "entity_type",
            "entity_id",
        )
    }
    return json.dumps(
        required | {"occurred_at": "2026-03-07T08:00:00+09:00"} | overrides
    )


def test_csv_parsing_unquotes_fields_and_preserves_text(spark):
    lines = [
        HEADER,
        "",
        None,
        '"r,1"," Held ","say ""hi""","",1e2,"2026-03-07"',
        HEADER,
    ]
    loaded_df = RESERVATION_EXPORT.validate(csv_lines(spark, lines))
    assert values(loaded_df) == [
        ("night.csv", "loaded", "r,1", " Held ", 'say "hi"', None, 100.0, day(0), None)
    ]


def test_csv_validation_reports_first_failed_check(spark):
    expected = {
        "r,s,c,t,1": "bad_shape",
        "r,s,c,t,1,2026-03-07,": "bad_shape",
        'r,s"s,c,t,1,2026-03-07': "bad_shape",
        'r,"s"s,c,t,1,2026-03-07': "bad_shape",
        'r,s,c,t,1,2026-03-07,"open': "bad_shape",
        " ": "bad_shape",
        ",s,c,t,NaN,2026-03-07": "bad_type",
        "r,s,c,t,1,2026-02-30": "bad_type",
        '"",s,c,t,1,2026-03-07': "missing_key",
        "r,s,c,t,1,": "missing_key",
    }
    assert (
        collect_by_key(
            RESERVATION_EXPORT.validate(csv_lines(spark, expected)),
            "rejected_line",
            "verdict",
        )
        == expected
    )


def test_long_quoted_field_is_not_truncated(spark):
    line = 'r,"' + 'a,""' * 50_000 + '",c,t,1,2026-03-07'
    assert values(RESERVATION_EXPORT.validate(csv_lines(spark, [line])), "status") == [
        'a,"' * 50_000
    ]


def test_csv_reload_overwrites_loaded_and_rejected_outputs(spark, empty_dir, tmp_path):
    (tmp_path / "in").mkdir()
    for day_offset, name in enumerate(("first", "second")):
        (tmp_path / "in" / "night 1.csv").write_text(
            f"{HEADER}\r\n{name},,,,,{day(day_offset)}\r\n{name}\r\n"
        )
        jobs.reservations_csv_load(
            spark, empty_dir, f"{tmp_path}/out", csv_dir=f"{tmp_path}/in"
        )
    loaded_df = spark.read.parquet(f"{tmp_path}/out/raw_reservations")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_reservation_lines")
    assert values(loaded_df, "reservation_id", "snapshot_date") == [("second", day(1))]
    assert values(rejected_df) == [("night 1.csv", "bad_shape", "second")]


def test_archived_lines_round_trip_through_files(spark, folder):
    file_names = ["a b+50%.csv", "in/side=1.csv", "_hidden", "nächte.csv", ""]
    lines = ["x", " é ", "two\nlines", "end\r"]
    rows = [
        (name, n, line)
        for name in file_names
        for n, line in enumerate(["\N{BYTE ORDER MARK}marked", *lines])
    ]
    archived_df = make_df(
        spark, "file_name string, line_no long, raw_line string", rows
    )
    assert collect_multiset(
        restore_files(archived_df, f"{folder}/files")
    ) == collect_multiset(archived_df.drop("line_no"))


def test_feed_validation_reports_first_failed_check(spark):
    expected = {
        None: "malformed",
        "null": "malformed",
        make_json_line() + "}": "malformed",
        make_json_line(event_id=None, sequence_number="7"): "missing_required",
        make_json_line().replace("event_id", "Event_Id"): "missing_required",
        make_json_line(event_id=7): "bad_type",
        make_json_line(schema_version=1.0): "bad_type",
        make_json_line(received_at="2026-03-07T00:00:00"): "bad_type",
        make_json_line(
            event_id="", actor_id=None, loaded_at="ignored", extra=[1], payload=3
        ): "appended",
    }
    assert (
        collect_by_key(validate_lines(feed(spark, expected)), "raw_line", "verdict")
        == expected
    )


def test_accepted_events_preserve_raw_payload_text(spark):
    texts = [
        '{"n":1e400}',
        '{"z": ' + "1234567890" * 4 + ', "a": [1.2345678901234567891e5]}',
        '"}"',
        "null",
    ]
    lines = [
        make_json_line(payload="overridden")[:-1] + f', "payload" : {text} }}'
        for text in texts
    ] + [make_json_line()]
    assert values(
        get_accepted_events(validate_lines(feed(spark, lines))).orderBy("line_id"),
        "payload",
    ) == [*texts, None]


def test_ingest_retry_stores_each_line_once_and_preserves_existing_files(spark, folder):
    feed_ingest = FeedIngest(spark, folder)
    payload = {"city": "Zürich", "prices": [1.5, None, {"big": 2**70}]}
    feed_ingest.log.start_from(events(spark, event("old", occurred_at=at(hours=-5))))
    files_before = list_data_files(f"{folder}/event_log")
    lines_df = feed(
        spark,
        [make_json_line(payload=payload), make_json_line(payload=payload), "cut off"],
    )
    with stopped_after(EventLog, "append"):
        feed_ingest.ingest(lines_df)
    for _ in range(2):
        feed_ingest.ingest(lines_df)

    stored = collect_by_key(
        feed_ingest.stored_lines(), "line_id", "verdict", "event_date", "loaded_at"
    )
    assert stored == {
        0: ("appended", day(-1), at(days=9)),
        1: stored[0],
        2: ("malformed", None, None),
    }
    assert (
        json.loads(collect_by_key(feed_ingest.stored_lines(), "line_id", "payload")[0])
        == payload
    )
    assert files_before < list_data_files(f"{folder}/event_log")


def test_reloading_deliveries_keeps_source_duplicates_and_quarantines_invalid_rows_once(
    spark, folder
):
    log = EventLog(spark, folder)
    quarantine = Table(spark, f"{folder}/rejected", REJECTED_EVENTS_SCHEMA)
    valid_events = [event("plain"), event("plain"), event("scalar", payload="7")]
    deliveries_df = events(
        spark,
        *valid_events,
        event("blank", payload=""),
        event("undated", occurred_at=None),
    )
    for _ in range(2):
        load_deliveries(deliveries_df, log, quarantine)
    assert collect_multiset(log.read_all(), "event_id") == {"plain": 2, "scalar": 1}
    reasons = collect_by_key(quarantine.read(), "event_id", "reason")
    assert reasons == {"blank": "invalid_payload", "undated": "missing_required"}


def test_append_rejects_event_with_missing_required_field(spark, folder):
    log = EventLog(spark, folder)
    with pytest.raises(Exception, match="lacks its required entity_id"):
        log.append(events(spark, event("whole"), event("partial", entity_id=None)))
    assert log.read_all().isEmpty()


def test_log_is_sorted_within_date_partitions(spark, folder):
    event_types = [(domain, name) for name in "zyx" for domain in "cba"]
    EventLog(spark, folder).append(
        events(
            spark, *(event(d + n, event_domain=d, event_name=n) for d, n in event_types)
        )
    )
    (stored,) = (
        pq.ParquetFile(path).read() for path in Path(folder).rglob("*.parquet")
    )
    assert stored["event_id"].to_pylist() == sorted(map("".join, event_types))


def test_scan_prunes_to_whole_utc_days_and_requires_both_bounds(spark, folder):
    log = EventLog(spark, folder)
    timestamps = {
        "before": at(microseconds=-1),
        "first": at(),
        "last": at(days=2, microseconds=-1),
        "after": at(days=2),
    }
    log.append(
        events(spark, *(event(name, occurred_at=ts) for name, ts in timestamps.items()))
    )
    for name in list_data_files(f"{folder}/event_log"):
        if not name.startswith(("event_date=2026-03-07", "event_date=2026-03-08")):
            Path(folder, "event_log", name).write_text(
                "unreadable, so opening it fails the test"
            )

    assert sorted(values(log.scan(day(0), day(1)), "event_id")) == ["first", "last"]
    with pytest.raises(ValueError, match="both a first and a last day"):
        log.scan(day(0), None)


@pytest.mark.parametrize("tables", ["messy_dir", "empty_dir"])
def test_compaction_preserves_rows_and_writes_one_file_per_partition(
    request, spark, folder, tables
):
    data_dir = request.getfixturevalue(tables)
    log = EventLog(spark, folder)
    jobs.event_log_ingest(spark, data_dir, folder)
    rows_before = collect_multiset(log.read_all())
    report_df = jobs.event_log_compact(spark, data_dir, folder)
    assert collect_multiset(log.read_all()) == rows_before
    assert collect_by_key(report_df, "event_date", "stored_rows") == collect_multiset(
        log.read_all(), "event_date"
    )
    assert len(list_data_files(f"{folder}/event_log")) == report_df.count()


def test_reexport_overwrites_only_in_range_partitions_present_in_source(spark, folder):
    initial_rows = [interaction(f"day{n}", created_at=at(days=n)) for n in range(3)] + [
        interaction("x", created_at=None)
    ]
    export_raw_table(make_raw_payments_df(spark, *initial_rows), "created_at", folder)
    updated_df = make_raw_payments_df(
        spark,
        interaction("new"),
        interaction("new"),
        interaction("out", created_at=at(days=2)),
    )
    counts_df = export_raw_table(updated_df, "created_at", folder, day(0), day(1))

    assert values(counts_df) == [(day(0), 2, 2, 1)]
    exported_df = spark.read.parquet(folder).drop("export_date")
    assert exported_df.dtypes == updated_df.dtypes
    assert collect_multiset(exported_df, "id") == {
        "new": 2,
        "day1": 1,
        "day2": 1,
        "x": 1,
    }


def test_export_fails_on_row_count_mismatch(spark, messy_dir, folder, monkeypatch):
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace_days",
        lambda table, df: table.replace(df.limit(5)),
    )
    with pytest.raises(ExportMismatchError):
        jobs.raw_layer_export(spark, messy_dir, folder)
