"""Audits that measure gaps and inaccuracies in the status history derived from nightly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from wayledger.events.deliveries import (
    EVENT_ORDER,
    filter_booking_events,
    get_lifecycle_events,
)
from wayledger.functions.money import money_change
from wayledger.functions.times import utc_day
from wayledger.functions.values import is_distinct_from, replace_values
from wayledger.operators.joins import lookup_join
from wayledger.reservations.history import (
    snapshot_window,
    deduplicate_snapshots,
    nightly_statuses,
)
from wayledger.scratch import materialize
from wayledger.statuses import BOOKING_SYNONYMS, CLOSED_BOOKING_STATUSES


def snapshot_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each observed status change, with the number of unobserved days on which it may have occurred."""
    changes = (
        nightly_statuses(snapshots)
        .withColumn("previous_seen_on", lag("snapshot_date").over(snapshot_window()))
        .withColumn("previous_status", lag("status").over(snapshot_window()))
        .filter(is_distinct_from("status", "previous_status"))
    )
    return changes.select(
        "reservation_id",
        col("snapshot_date").alias("observed_on"),
        "previous_seen_on",
        "previous_status",
        col("status").alias("new_status"),
        isnull("previous_seen_on").alias("is_first_sight"),
        (datediff("snapshot_date", "previous_seen_on") - 1).alias("unobserved_days"),
    )


def snapshot_exits(snapshots: DataFrame) -> DataFrame:
    """Return reservations present in one snapshot but absent from the next. Dates with no snapshot are ignored."""
    statuses = nightly_statuses(snapshots).withColumn(
        "returned_on", lead("snapshot_date").over(snapshot_window())
    )
    exits = statuses.join(
        broadcast(_consecutive_snapshot_dates(snapshots)), "snapshot_date"
    ).filter(is_distinct_from("returned_on", "next_snapshot_date"))
    return exits.select(
        "reservation_id",
        col("snapshot_date").alias("last_seen_on"),
        col("status").alias("last_status"),
        col("next_snapshot_date").alias("absent_on"),
        "returned_on",
    )


def exit_reasons(snapshots: DataFrame, event_log: DataFrame) -> DataFrame:
    """Classify why reservations permanently dropped out of the snapshots.

    Use a closed status from the last snapshot, falling back to one from the event log as of `absent_on`.
    If neither status is closed, the reason is "unexplained".
    """
    exits = materialize(
        snapshot_exits(snapshots).filter(isnull("returned_on")), "exits"
    )
    events = filter_booking_events(get_lifecycle_events(event_log))
    log_statuses = (
        lookup_join(events, exits, ["reservation_id"], "inner")
        .filter(utc_day("occurred_at") <= col("absent_on"))
        .groupBy("reservation_id")
        .agg(max_by("new_status", struct(*EVENT_ORDER)).alias("log_status"))
    )
    snapshot_closed, log_closed = (
        col(name).isin(*CLOSED_BOOKING_STATUSES)
        for name in ("last_status", "log_status")
    )
    reason = (
        when(snapshot_closed, col("last_status"))
        .when(log_closed, col("log_status"))
        .otherwise("unexplained")
    )
    return exits.join(log_statuses, "reservation_id", "left").select(
        "reservation_id",
        "last_status",
        "absent_on",
        "log_status",
        reason.alias("exit_reason"),
        when(snapshot_closed, "snapshot").when(log_closed, "log").alias("evidence"),
    )


def snapshot_missing_days(snapshots: DataFrame) -> DataFrame:
    """Return dates with no snapshot, with the number of transitions first observed in the next snapshot."""
    counts = (
        snapshot_transitions(snapshots)
        .groupBy(col("observed_on").alias("next_snapshot_date"))
        .count()
    )
    gaps = _consecutive_snapshot_dates(snapshots).filter(
        datediff("next_snapshot_date", "snapshot_date") > 1
    )
    missing_dates = sequence(
        date_add("snapshot_date", 1), date_sub("next_snapshot_date", 1)
    )
    return gaps.join(counts, "next_snapshot_date", "left").select(
        explode(missing_dates).alias("missing_date"),
        col("snapshot_date").alias("previous_snapshot_date"),
        "next_snapshot_date",
        coalesce("count", lit(0)).alias("transitions_after"),
    )


def find_unobserved_transitions(
    event_log: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return logged booking transitions not captured by that day's snapshot, using the snapshot status names."""
    transition = struct(
        "reservation_id", "transition_date", "previous_status", "new_status"
    ).alias("transition")
    statuses = {
        name: replace_values(col(name), BOOKING_SYNONYMS)
        for name in ("previous_status", "new_status")
    }
    logged = (
        filter_booking_events(get_lifecycle_events(event_log, "previous_status"))
        .withColumns({**statuses, "transition_date": utc_day("occurred_at")})
        .filter(is_distinct_from("previous_status", "new_status"))
        .groupBy(transition)
        .agg(count("*").alias("logged_count"))
    )
    observed = snapshot_transitions(snapshots).withColumnRenamed(
        "observed_on", "transition_date"
    )
    joined = logged.join(
        observed.select(transition, lit(1).alias("seen")), "transition", "left"
    )
    missed_count = (col("logged_count") - coalesce("seen", lit(0))).alias(
        "missed_count"
    )
    return joined.select("transition.*", "logged_count", missed_count).filter(
        col("missed_count") > 0
    )


def attribute_drift(snapshots: DataFrame) -> DataFrame:
    """Return company, traveler and amount changes. The history only records these if the status also changed."""
    attributes = struct("status", "company_id", "traveler_id", "amount_usd")
    with_previous = deduplicate_snapshots(snapshots).withColumn(
        "before", lag(attributes).over(snapshot_window())
    )
    changes = with_previous.filter(isnotnull("before")).select(
        "reservation_id",
        "snapshot_date",
        is_distinct_from("company_id", "before.company_id").alias("company_changed"),
        is_distinct_from("traveler_id", "before.traveler_id").alias("traveler_changed"),
        is_distinct_from("amount_usd", "before.amount_usd").alias("amount_changed"),
        money_change(col("before.amount_usd"), col("amount_usd")).alias(
            "amount_change_usd"
        ),
        is_distinct_from("status", "before.status").alias("status_changed"),
    )
    return changes.filter(
        col("company_changed") | col("traveler_changed") | col("amount_changed")
    )


def _consecutive_snapshot_dates(snapshots: DataFrame) -> DataFrame:
    """Pair each snapshot date with the next one. The result has at most one row per calendar day."""
    next_date = lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    return (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumn("next_snapshot_date", next_date)
        .dropna()
    )
