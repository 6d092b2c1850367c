"""Streaming alerts on entity histories, withdrawn when late-arriving events invalidate them.

Events can arrive arbitrarily late, so entity histories are persisted in a table. Each micro-batch
re-evaluates the batch rule around its new events and logs only alert state changes. The state store
identifies duplicate deliveries and tracks each entity's event dates and first-seen time, so a batch
reads only the days adjacent to a new event instead of the entity's full history.

A finding is `waiting` until the stream's clock passes its `due_at`, and is then `raised`. If it no longer
applies it is `withdrawn`, or `cleared` if it was never raised. A finding whose details change is replaced
by a new one in the same batch. The clock uses event time, never processing time.
"""

import json
from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from wayledger.events.chains import chain_gaps
from wayledger.events.deliveries import (
    ARRIVAL_COLUMNS,
    ENTITY_KEY,
    EVENT_ORDER,
    event_dedup,
    filter_lifecycle_deliveries,
)
from wayledger.events.stays import APPROVAL_SLA, get_approval_requests
from wayledger.functions.times import shift_timestamp, utc_day
from wayledger.functions.values import is_distinct_from
from wayledger.operators.joins import lookup_join
from wayledger.operators.unions import union_by_name
from wayledger.paths import SharedPath
from wayledger.schemas import DATE, EVENTS, STRING, TIMESTAMP, schema_of, subset
from wayledger.scratch import materialize
from wayledger.sources.tables import collect_distinct_days, filter_by_batch_keys
from wayledger.streaming.batch_log import BatchLog
from wayledger.streaming.job import StreamJob

OUT_OF_ORDER_WAIT = timedelta(hours=1)

# History rows are grouped into buckets by entity and UTC day.
_BUCKET_KEY = ["filed_under", "filed_on"]


class AlertStream(StreamJob):
    """Evaluates the rule defined in `findings` and logs each `alert_state` transition to `alerts`."""

    reads = (
        *ARRIVAL_COLUMNS,
        *ENTITY_KEY,
        *EVENT_ORDER,
        "event_name",
        "previous_status",
        "new_status",
        "environment",
    )
    output_mode = "update"
    details: StructType
    # The column in `details` that holds a finding's event time.
    dated_by = "occurred_at"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        entity_schema = subset(EVENTS, *ENTITY_KEY)
        self._finding = schema_of(
            entity_schema, self.details, event_id=STRING, due_at=TIMESTAMP
        )
        self._clock = SharedPath(spark, f"{folder}/clock")
        history_schema = schema_of(
            subset(EVENTS, *self.reads),
            seen_at=TIMESTAMP,
            filed_under=entity_schema,
            filed_on=DATE,
        )
        self.history = BatchLog(
            spark, f"{folder}/history", history_schema, ["filed_on", "seen_at"]
        )
        alert_schema = schema_of(self._finding, alert_state=STRING, filed_on=DATE)
        self.alerts = BatchLog(spark, f"{folder}/alerts", alert_schema, ["filed_on"])

    @abstractmethod
    def findings(self, deliveries: DataFrame) -> DataFrame:
        """Return the entity key, `event_id`, `due_at` and `details` of each finding in the given histories.

        A finding may depend only on its own event and the events immediately before and after it.
        """

    def clock_reading(self) -> Column:
        """Return the event time to which a lifecycle delivery can advance the clock."""
        return col("occurred_at")

    def is_watched(self) -> Column:
        """Return whether the entity in `filed_under` can have findings. History is stored only for these entities."""
        return lit(True)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Track when each event and entity was seen, along with each event's earliest delivery."""
        # The batch timestamp identifies the micro-batch and is stable across retries.
        batch_timestamp = current_timestamp()
        deliveries = _assign_buckets(filter_lifecycle_deliveries(stream)).withColumns(
            {"seen_at": batch_timestamp, "reading": self.clock_reading()}
        )
        deliveries = deliveries.withColumn("row", struct(*self.reads, "seen_at"))
        # Explode each delivery into an event row and an entity row. A union would read the stream twice.
        is_event_row = col("for_event")
        exploded = deliveries.withColumn("for_event", explode(lit([True, False])))
        keyed_rows = exploded.filter(is_event_row | self.is_watched()).select(
            "seen_at",
            *(
                when(is_event_row, col(name)).alias(name)
                for name in ("event_id", "reading", "row")
            ),
            *(when(~is_event_row, col(name)).alias(name) for name in _BUCKET_KEY),
        )
        return (
            keyed_rows.groupBy("event_id", "filed_under")
            .agg(
                F.min("row").alias("earliest"),
                F.max("reading").alias("reading"),
                F.min("seen_at").alias("known_since"),
                sort_array(collect_set("filed_on")).alias("days"),
                (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
            )
            .withColumn("now", batch_timestamp)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Observe these timestamps while materializing the batch to avoid an extra scan for each.
        observation = Observation()
        batch = batch.observe(
            observation,
            F.max(unix_micros("reading")).alias("reading"),
            F.min(
                when(
                    _is_earliest_delivery() & ~col("is_new"), unix_micros("known_since")
                )
            ).alias("displaced_since"),
        )
        # A delivery for an unmonitored entity matters only if it supersedes another, whose entity may be monitored.
        updates = self.stored(
            _deduplicate_batch(batch).filter(self.is_watched() | ~col("is_new"))
        )
        was_due, is_due = map(
            _is_due_at, self._advance_clock(observation.get["reading"], batch_id)
        )
        earliest_deliveries, tombstones = self._new_originals(
            updates, observation.get["displaced_since"], batch_id
        )
        self.history.write(batch_id, union_by_name([earliest_deliveries, tombstones]))

        previous_alerts = self.alerts.before(batch_id).withColumn(
            "filed_under", struct(*ENTITY_KEY)
        )
        histories, affected_buckets, date_filter = self._surroundings(
            updates.filter(self.is_watched()), tombstones, batch_id
        )
        # Spark infers this filter for only one of the two lookups. Applying it to both lets them share a shuffle.
        affected_buckets = affected_buckets.filter(date_filter)
        current_findings = lookup_join(
            _assign_buckets(self.findings(histories), self.dated_by),
            affected_buckets,
            _BUCKET_KEY,
            "left_semi",
        )
        # Candidates for a state change: current findings, alerts in re-evaluated buckets, and alerts that may now be due.
        candidates = [
            current_findings.select(*self._finding.names, lit(True).alias("holds")),
            filter_by_batch_keys(
                previous_alerts.filter(date_filter), affected_buckets, _BUCKET_KEY
            ).withColumn("holds", lit(False)),
            previous_alerts.filter(~was_due),
        ]
        self.alerts.write(
            batch_id,
            _assign_buckets(
                self._changes(union_by_name(candidates), is_due), self.dated_by
            ),
        )

    def raised(self) -> DataFrame:
        return self._in_state("raised")

    def release_waiting(self) -> None:
        """Raise all waiting findings immediately, appending the state changes to the last batch."""
        waiting = _assign_buckets(self._in_state("waiting"), self.dated_by)
        self.alerts.extend_last_batch(waiting.withColumn("alert_state", lit("raised")))

    def _advance_clock(
        self, max_event_micros: int | None, batch_id: int
    ) -> tuple[int | None, int | None]:
        """Advance the clock, stored in two alternating files, and return its old and new values in epoch microseconds."""
        previous_micros = (
            json.loads((self._clock / str((batch_id - 1) % 2)).read_text())
            if batch_id
            else None
        )
        current_micros = max(
            (
                micros
                for micros in (previous_micros, max_event_micros)
                if micros is not None
            ),
            default=None,
        )
        (self._clock / str(batch_id % 2)).write_text(json.dumps(current_micros))
        return previous_micros, current_micros

    def _new_originals(
        self, updates: DataFrame, superseded_since_micros: int | None, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the new earliest deliveries, and tombstones for events that changed bucket.

        When a delivery supersedes one for a different entity or day, a copy is assigned to the old
        bucket as a tombstone, which removes the event from that history.
        """
        events = updates.filter(isnotnull("event_id"))
        earliest_deliveries = events.filter(self.is_watched())
        if superseded_since_micros is None:
            return earliest_deliveries, earliest_deliveries.limit(0)
        # Materialize for accurate size statistics. If the result is small, the history lookup avoids a shuffle.
        superseding = materialize(
            events.filter(~col("is_new")).select(*self.reads, "seen_at"), "displacing"
        )
        previous_history = self.history.before(batch_id).filter(
            _is_seen_since(superseded_since_micros)
        )
        previous_buckets = (
            filter_by_batch_keys(previous_history, superseding, ["event_id"])
            .select("event_id", *_BUCKET_KEY)
            .distinct()
        )
        tombstones = superseding.join(previous_buckets, "event_id").filter(
            _is_in_other_bucket()
        )
        tombstones, tombstone_count = _materialize_with_metric(
            tombstones, "moved", count("*")
        )
        return earliest_deliveries, (
            tombstones if tombstone_count else tombstones.limit(0)
        )

    def _surroundings(
        self, updates: DataFrame, tombstones: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame, Column]:
        """Return the rule's input history, the buckets to re-evaluate, and a filter for the dates read.

        New events can change findings on the entity's previous and next active days, and evaluating those needs one
        more day on each side. If conflicting deliveries left any of these days empty, read the entity's full history.
        """
        nearby_buckets = _get_nearby_buckets(union_by_name([updates, tombstones]))
        nearby_buckets, first_seen_micros = _materialize_with_metric(
            nearby_buckets, "surroundings", F.min(unix_micros("known_since"))
        )
        date_filter = _is_in_bucket_partitions(nearby_buckets)
        affected_buckets = nearby_buckets.filter("distance <= 1").select(_BUCKET_KEY)

        # The current batch's rows are all in nearby buckets, so only previous batches need a lookup.
        previous_history = filter_by_batch_keys(
            self.history.before(batch_id).filter(
                date_filter & _is_seen_since(first_seen_micros)
            ),
            nearby_buckets,
            _BUCKET_KEY,
        )
        has_bucket_date = isnotnull("filed_on")
        previous_history = materialize(
            union_by_name([previous_history, tombstones.filter(has_bucket_date)]),
            "histories",
        )
        histories = union_by_name([previous_history, updates.filter(has_bucket_date)])

        nonempty_buckets = (
            _assign_buckets(event_dedup(previous_history, *ENTITY_KEY, "occurred_at"))
            .select(_BUCKET_KEY)
            .distinct()
        )
        entities_with_empty_buckets = (
            nearby_buckets.filter(~col("has_original"))
            .join(nonempty_buckets, _BUCKET_KEY, "left_anti")
            .select("filed_under")
        )
        if entities_with_empty_buckets.isEmpty():
            return histories, affected_buckets, date_filter
        full_histories = materialize(
            filter_by_batch_keys(
                self.history.read(), entities_with_empty_buckets, ["filed_under"]
            ),
            "histories",
        )
        affected_buckets = affected_buckets.unionByName(
            full_histories.select(_BUCKET_KEY).distinct()
        )
        return (
            union_by_name([histories, full_histories]),
            affected_buckets,
            date_filter | _is_in_bucket_partitions(full_histories),
        )

    def _in_state(self, state: str) -> DataFrame:
        findings = (
            self.alerts.read()
            .groupBy(self._finding.names)
            .agg(_latest_alert_state().alias("alert_state"))
        )
        return findings.filter(col("alert_state") == state)

    def _changes(self, candidates: DataFrame, is_due: Column) -> DataFrame:
        findings = candidates.groupBy(self._finding.names).agg(
            _latest_alert_state().alias("old_state"), F.max("holds").alias("holds")
        )
        was_waiting, was_raised = (
            col("old_state") == state for state in ("waiting", "raised")
        )
        is_active = coalesce("holds", was_waiting | was_raised)
        new_state = (
            when(is_active & (is_due | was_raised), "raised")
            .when(is_active, "waiting")
            .when(was_raised, "withdrawn")
            .when(was_waiting, "cleared")
            .otherwise(col("old_state"))
        )
        return findings.withColumn("alert_state", new_state).filter(
            is_distinct_from("alert_state", "old_state")
        )


class ChainGapAlerts(AlertStream):
    """Alerts on chain gaps that are still open `wait` after their event, or when the input ends."""

    details = schema_of(
        event_name=STRING,
        occurred_at=TIMESTAMP,
        expected_previous_status=STRING,
        claimed_previous_status=STRING,
    )

    def __init__(
        self, spark: SparkSession, folder: str, wait: timedelta = OUT_OF_ORDER_WAIT
    ):
        super().__init__(spark, folder)
        self.wait = wait

    def findings(self, deliveries: DataFrame) -> DataFrame:
        return chain_gaps(deliveries).withColumn(
            "due_at", shift_timestamp("occurred_at", self.wait)
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        self.catch_up(stream)
        self.release_waiting()
        return self.result()

    def result(self) -> DataFrame:
        return self.raised().select(
            "entity_type", "entity_id", "event_id", *self.details.names
        )


class ApprovalTimeoutAlerts(AlertStream):
    """Alerts on booking requests pending for longer than `target`, even if the booking has no further events."""

    details = schema_of(requested_at=TIMESTAMP, decided_at=TIMESTAMP)
    dated_by = "requested_at"

    def __init__(
        self, spark: SparkSession, folder: str, target: timedelta = APPROVAL_SLA
    ):
        super().__init__(spark, folder)
        self.target = target

    def clock_reading(self) -> Column:
        return when(col("entity_type") == "booking", col("occurred_at"))

    def is_watched(self) -> Column:
        return col("filed_under.entity_type") == "booking"

    def findings(self, deliveries: DataFrame) -> DataFrame:
        requests = get_approval_requests(deliveries).withColumnsRenamed(
            {
                "reservation_id": "entity_id",
                "entered_at": "requested_at",
                "left_at": "decided_at",
            }
        )
        requests_with_deadline = requests.withColumn(
            "due_at", shift_timestamp("requested_at", self.target)
        )
        return requests_with_deadline.filter(
            isnull("decided_at") | (col("decided_at") > col("due_at"))
        )

    def result(self) -> DataFrame:
        alerts = self.raised().withColumnsRenamed(
            {"entity_id": "reservation_id", "due_at": "deadline_at"}
        )
        return alerts.select(
            "event_id", "reservation_id", "requested_at", "deadline_at", "decided_at"
        )


def _assign_buckets(df: DataFrame, timestamp_col: str = "occurred_at") -> DataFrame:
    return df.withColumns(
        {"filed_under": struct(*ENTITY_KEY), "filed_on": utc_day(timestamp_col)}
    )


def _is_in_other_bucket() -> Column:
    """Return whether a delivery's bucket differs from its own entity or event date."""
    return (col("filed_under") != struct(*ENTITY_KEY)) | ~col("filed_on").eqNullSafe(
        utc_day("occurred_at")
    )


def _is_earliest_delivery() -> Column:
    """Return whether the event's earliest known delivery is in the current batch."""
    return isnotnull("event_id") & (col("earliest.seen_at") == col("now"))


def _deduplicate_batch(batch: DataFrame) -> DataFrame:
    """Return new earliest deliveries with their buckets, plus entity rows (null `event_id` and `filed_on`)."""
    updates = batch.filter(_is_earliest_delivery() | isnotnull("filed_under"))
    updates = updates.select(
        "earliest.*",
        "is_new",
        "days",
        "known_since",
        col("filed_under").alias("entity"),
    )
    return (
        _assign_buckets(updates)
        .withColumn("filed_under", coalesce("entity", "filed_under"))
        .drop("entity")
    )


def _get_nearby_buckets(updates: DataFrame) -> DataFrame:
    """Return buckets within a `distance` of two from an updated bucket, measured in the entity's active days."""
    is_entity_row = isnull("event_id")
    entities = updates.groupBy("filed_under").agg(
        bool_or(~is_entity_row).alias("is_touched"),
        collect_set("filed_on").alias("touched"),
        collect_set(when(~_is_in_other_bucket(), col("filed_on"))).alias(
            "with_original"
        ),
        *(
            F.max(when(is_entity_row, col(name))).alias(name)
            for name in ("days", "known_since")
        ),
    )
    entity_days = entities.filter("is_touched").select(
        "*", posexplode_outer("days").alias("place", "filed_on")
    )
    distance = expr(
        "array_min(transform(touched, day -> abs(array_position(days, day) - 1 - place)))"
    )
    return entity_days.select(
        *_BUCKET_KEY,
        "known_since",
        coalesce(distance, lit(0)).alias("distance"),
        coalesce(array_contains("with_original", col("filed_on")), lit(False)).alias(
            "has_original"
        ),
    ).filter("distance <= 2")


def _materialize_with_metric(
    df: DataFrame, label: str, metric_expr: Column
) -> tuple[DataFrame, int | None]:
    """Materialize `df` and return it with a metric observed in the same pass, avoiding a second scan."""
    observation = Observation()
    return (
        materialize(df.observe(observation, metric_expr.alias("value")), label),
        observation.get["value"],
    )


def _is_in_bucket_partitions(buckets: DataFrame) -> Column:
    return col("filed_on").isin(
        [
            lit(day).cast(DATE)
            for day in collect_distinct_days(buckets, "filed_on")
            if day
        ]
    )


def _is_seen_since(first_seen_micros: int | None) -> Column:
    """Return a filter that skips files written before a key was first seen, or all files if given None."""
    return (
        lit(False)
        if first_seen_micros is None
        else col("seen_at") >= timestamp_micros(lit(first_seen_micros))
    )


def _is_due_at(clock_micros: int | None) -> Column:
    return (
        lit(False)
        if clock_micros is None
        else col("due_at") < timestamp_micros(lit(clock_micros))
    )


def _latest_alert_state() -> Column:
    # Break ties within a batch so that rows from `release_waiting` supersede the waiting rows.
    return F.max(struct("batch_id", col("alert_state") != "waiting", "alert_state"))[
        "alert_state"
    ]
