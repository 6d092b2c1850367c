import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import lit

from tests.rows import (
    at,
    collect_multiset,
    collect_by_key,
    list_data_files,
    day,
    event,
    events,
    sighting,
    make_raw_reservations_df,
    values,
)
from tests.stops import stopped_while_swapping_days
from wayledger.plans.reservations.jobs import scd2_incremental_merge
from wayledger.reservations import audits, history, nightly
from wayledger.reservations.history import stg_reservations


def test_scd2_opens_interval_only_on_status_change(spark):
    statuses = [None, "pending", "pending", "approved", "pending", None]
    snapshots_df = make_raw_reservations_df(
        spark,
        *(
            sighting(n, status, amount_usd=float(n))
            for n, status in enumerate(statuses)
        ),
    )
    intervals_df = (
        stg_reservations(snapshots_df)
        .orderBy("valid_from")
        .drop("reservation_id", "company_id", "traveler_id")
    )
    assert values(intervals_df) == [
        (None, "pending", day(1), day(3), False, 1),
        ("pending", "approved", day(3), day(4), False, 3),
        ("approved", "pending", day(4), day(5), False, 4),
        ("pending", None, day(5), None, True, 5),
    ]


def test_status_as_of_returns_new_status_on_change_date(spark):
    intervals_df = stg_reservations(
        make_raw_reservations_df(spark, sighting(1, "pending"), sighting(3, "approved"))
    )
    dates_df = make_raw_reservations_df(
        spark, *(sighting(n, None) for n in (0, 1, 2, 3, 40))
    ).select("reservation_id", "snapshot_date")
    result_df = history.status_as_of(dates_df, intervals_df, "snapshot_date").orderBy(
        "snapshot_date"
    )
    assert values(result_df, "reservation_status") == [
        None,
        "pending",
        "pending",
        "approved",
        "approved",
    ]


def test_missing_snapshots_count_as_unobserved_days_not_exits(spark):
    always_present_rows = [
        sighting(n, "pending" if n < 4 else "approved") for n in (0, 1, 4, 5)
    ]
    snapshots_df = make_raw_reservations_df(
        spark,
        *always_present_rows,
        *(sighting(n, "pending", reservation_id="flaky") for n in (0, 4)),
    )
    assert collect_multiset(
        audits.snapshot_exits(snapshots_df),
        "reservation_id",
        "absent_on",
        "returned_on",
    ) == {
        ("flaky", day(1), day(4)): 1,
        ("flaky", day(5), None): 1,
    }
    assert sorted(values(audits.snapshot_missing_days(snapshots_df))) == [
        (day(n), day(1), day(4), 1) for n in (2, 3)
    ]
    assert values(
        audits.snapshot_transitions(snapshots_df).filter("not is_first_sight"),
        "unobserved_days",
    ) == [2]


def test_detects_intraday_reverts_missed_by_snapshots(spark):
    transitions = map(
        ">".join,
        pairwise(["", "initialized", "requested", "approved", "requested", "approved"]),
    )
    events_df = events(
        spark,
        *(
            event(str(n), transition, occurred_at=at(hours=22 + n))
            for n, transition in enumerate(transitions)
        ),
    )
    unobserved_df = audits.find_unobserved_transitions(
        events_df,
        make_raw_reservations_df(
            spark, sighting(0, "pending"), sighting(1, "approved")
        ),
    )
    assert collect_by_key(
        unobserved_df, "new_status", "logged_count", "missed_count"
    ) == {"approved": (2, 1), "pending": (1, 1)}


def test_capture_snapshot_overwrites_only_target_partition(spark, folder):
    table = nightly.snapshot_table(spark, folder)
    table.replace(
        make_raw_reservations_df(spark, *(sighting(n, "pending") for n in range(3)))
    )
    source_df = make_raw_reservations_df(
        spark, sighting(9, "approved", reservation_id="other")
    ).drop("snapshot_date")
    with stopped_while_swapping_days():
        nightly.capture_snapshot(table, str(day(1)), source_df)
    for _ in range(2):
        nightly.capture_snapshot(table, str(day(1)), source_df)
    assert collect_by_key(table.rows(), "snapshot_date", "reservation_id") == {
        day(0): "trip",
        day(1): "other",
        day(2): "trip",
    }


def test_incremental_merge_matches_full_rebuild_after_crash_and_reruns(spark, folder):
    rng = random.Random(1)
    rows = [
        sighting(
            rng.choice([0, 1, 3]),
            rng.choice(["pending", "approved", None]),
            reservation_id=f"r{n % 25}",
        )
        for n in range(70)
    ]
    table = nightly.history_table(spark, folder)
    snapshots = list(nightly.iter_snapshots(make_raw_reservations_df(spark, *rows)))
    for snapshot in snapshots[:2]:
        nightly.merge_snapshot(table, *snapshot)
    closed_interval_files = {
        name
        for name in list_data_files(folder)
        if name.startswith(f"valid_to={day(1)}")
    }
    with stopped_while_swapping_days():
        nightly.merge_snapshot(table, *snapshots[2])
    for snapshot in (snapshots[2], *snapshots):
        nightly.merge_snapshot(table, *snapshot)

    assert collect_multiset(table.rows()) == collect_multiset(
        stg_reservations(make_raw_reservations_df(spark, *rows))
    )
    assert closed_interval_files and closed_interval_files <= list_data_files(folder)


def test_merge_rejects_history_with_multiple_current_intervals(spark, folder):
    table = nightly.history_table(spark, folder)
    intervals_df = stg_reservations(
        make_raw_reservations_df(spark, sighting(0, "pending"))
    )
    table.replace(
        intervals_df.unionByName(intervals_df.withColumn("valid_from", lit(day(1))))
    )
    with pytest.raises(nightly.HistoryIntegrityError, match="trip"):
        nightly.merge_snapshot(
            table, str(day(2)), make_raw_reservations_df(spark, sighting(2, "approved"))
        )
    assert collect_multiset(table.rows(), "new_status") == {"pending": 2}


def test_nightly_job_rejects_reservation_without_current_interval(
    spark, empty_dir, folder
):
    intervals_df = stg_reservations(
        make_raw_reservations_df(spark, sighting(0, "pending"), sighting(1, "approved"))
    )
    nightly.history_table(spark, f"{folder}/reservation_history").replace(
        intervals_df.filter("NOT is_current")
    )
    with pytest.raises(nightly.HistoryIntegrityError, match="'current_intervals': 0"):
        scd2_incremental_merge(spark, empty_dir, folder)


def test_exit_reason_uses_last_snapshot_or_events_up_to_exit_date(spark):
    last_statuses = {
        "closed": "completed",
        "logged": "approved",
        "logged too late": "approved",
    }
    first_snapshot_rows = [
        sighting(0, status, reservation_id=reservation_id)
        for reservation_id, status in last_statuses.items()
    ]
    snapshots_df = make_raw_reservations_df(
        spark, *first_snapshot_rows, sighting(1, "pending")
    )
    cancellation_days = {"logged": 1, "logged too late": 2}
    events_df = events(
        spark,
        *(
            event(r, "approved>cancelled", entity_id=r, occurred_at=at(days=n))
            for r, n in cancellation_days.items()
        ),
    )
    assert collect_by_key(
        audits.exit_reasons(snapshots_df, events_df),
        "reservation_id",
        "exit_reason",
        "evidence",
    ) == {
        "closed": ("completed", "snapshot"),
        "logged": ("cancelled", "log"),
        "logged too late": ("unexplained", None),
    }
