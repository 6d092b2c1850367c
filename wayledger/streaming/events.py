"""Streaming jobs that incrementally update tables from the event stream.

No event-time watermark is set, since it would silently drop late events. Job state is kept in Spark's
state store, where each micro-batch looks up only its own keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
)

from wayledger.events.deliveries import (
    ARRIVAL_COLUMNS,
    CONTENT_COLUMNS,
    ENTITY_KEY,
    EVENT_ORDER,
    content_hash,
    event_dedup,
    has_event_name,
    filter_lifecycle_deliveries,
    get_payload_field,
    filter_production,
    with_parsed_payload,
)
from wayledger.events.monitoring import LATENESS_THRESHOLD, compute_hourly_service_lag
from wayledger.events.state import ENTITY_STATE_SCHEMA, aggregate_entity_state
from wayledger.functions import json_values as js
from wayledger.functions.times import millis_between, shift_timestamp, time_bucket
from wayledger.paths import SharedPath
from wayledger.schemas import EVENTS, LONG, STRING, TIMESTAMP, schema_of, subset
from wayledger.scratch import materialize
from wayledger.sources.event_feed import FeedIngest
from wayledger.sources.event_log import get_event_table
from wayledger.sources.tables import filter_by_batch_keys
from wayledger.sources.upsert import merge_upsert
from wayledger.streaming.batch_log import BatchLog
from wayledger.streaming.job import StreamJob

CHARGE_HORIZON = timedelta(days=7)
# Each reservation's charges are salted across this many join keys, and its creation event is replicated to each.
_CHARGE_SALT_COUNT = 8


class FeedIngestStream(StreamJob):
    """Validates landing JSON lines and writes each exactly once, to either the event log or the quarantine."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.outputs = FeedIngest(spark, folder)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.outputs.ingest(batch)

    def result(self) -> DataFrame:
        return self.outputs.stored_lines()


class EventDedupStream(StreamJob):
    """Maintains a deduplicated event table, keeping the content of each event's earliest delivery.

    Duplicates are detected from per-event metadata in the state store: earliest arrival, content hashes and
    batch timestamps. New events are appended without reading the table. A lookup is needed only when an
    earlier delivery with different content arrives.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = get_event_table(
            spark, f"{folder}/events", subset(EVENTS, *CONTENT_COLUMNS)
        )
        self._last_attempt = SharedPath(spark, f"{folder}/last_attempt")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the deliveries, plus a marker row for each of their events seen in a previous batch.

        A marker `is_outdated` if the event's earliest delivery is in this batch and may differ from the stored one.
        """
        # The batch timestamp identifies the micro-batch and is stable across retries.
        batch_timestamp = current_timestamp()
        dedup_state = (
            stream.withColumns({"content": content_hash(), "seen_at": batch_timestamp})
            .groupBy("event_id")
            .agg(
                F.min(struct(*ARRIVAL_COLUMNS, "seen_at")).alias("earliest"),
                (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
                (F.min("content") != F.max("content")).alias("has_versions"),
            )
        )
        is_outdated = (col("earliest.seen_at") == batch_timestamp) & col("has_versions")
        duplicate_markers = dedup_state.filter(~col("is_new")).select(
            "event_id", is_outdated.alias("is_outdated")
        )
        return stream.unionByName(duplicate_markers, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        observation = Observation()
        batch = batch.filter(isnotnull("event_id")).observe(
            observation, count_if("is_outdated").alias("outdated")
        )
        batch = self.stored(batch).withColumn("is_delivery", isnull("is_outdated"))
        if self._last_attempt.exists() and self._last_attempt.read_text() in (
            "",
            str(batch_id),
        ):
            # A previous attempt may have written some of the new events, so upsert to keep the retry idempotent.
            merge_upsert(
                self.events,
                _get_unseen_events(batch.filter("is_delivery OR NOT is_outdated")),
                ["event_id"],
            )
            return
        self._last_attempt.write_text(str(batch_id))
        self.events.append(_get_unseen_events(batch))
        if observation.get["outdated"]:
            # Materialize for accurate size statistics. If the result is small, the batch avoids another shuffle.
            outdated_ids = materialize(
                batch.filter("is_outdated").select("event_id"), "outdated"
            )
            corrections = _get_unseen_events(
                filter_by_batch_keys(
                    batch.filter("is_delivery"), outdated_ids, ["event_id"]
                )
            )
            merge_upsert(self.events, corrections, ["event_id"])

    def result(self) -> DataFrame:
        return self.events.rows()


class CurrentStateStream(StreamJob):
    """Publishes the current state of each entity in a batch. An older event never overwrites newer state."""

    reads = (*ENTITY_KEY, *EVENT_ORDER, "new_status", "environment")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = BatchLog(
            spark, f"{folder}/states", ENTITY_STATE_SCHEMA, ENTITY_KEY, latest_only=True
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return aggregate_entity_state(filter_lifecycle_deliveries(stream))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.states.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.states.latest().drop("last_sequence_number")


class HourlyLagStream(StreamJob):
    """Publishes volume and lag per service and arrival hour, republishing a window whenever it changes."""

    reads = ("source_service", "occurred_at", "received_at")
    output_mode = "update"
    _HOURS = schema_of(
        window_start=TIMESTAMP,
        source_service=STRING,
        deliveries=LONG,
        late_deliveries=LONG,
        max_lag_ms=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = LATENESS_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.hours = BatchLog(
            spark,
            f"{folder}/hours",
            self._HOURS,
            self._HOURS.names[:2],
            latest_only=True,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return compute_hourly_service_lag(stream, self.late_after)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.hours.latest()


class ChargeLinkStream(StreamJob):
    """Joins charges to their booking's creation event up to `horizon` earlier, regardless of arrival order.

    A stream-stream join buffers both sides in state. The join key includes a time bucket, so only rows at most
    two horizons apart are compared, and a salt, which spreads a skewed reservation's charges across partitions.
    """

    reads = (
        "event_id",
        "event_name",
        "entity_id",
        "occurred_at",
        "environment",
        "payload",
    )
    _MATCHES = schema_of(
        charge_event_id=STRING,
        booking_event_id=STRING,
        reservation_id=STRING,
        charged_at=TIMESTAMP,
        booked_at=TIMESTAMP,
        delay_ms=LONG,
    )

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = CHARGE_HORIZON
    ):
        super().__init__(spark, folder)
        self.horizon = horizon
        self.matches = BatchLog(
            spark, f"{folder}/matches", self._MATCHES, ["reservation_id"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        charges = with_parsed_payload(
            filter_production(stream).filter(has_event_name("payment_charged"))
        ).select(
            js.string_only(get_payload_field("reservation_id")).alias("reservation_id"),
            col("event_id").alias("charge_event_id"),
            col("occurred_at").alias("charged_at"),
            time_bucket("occurred_at", self.horizon).alias("period"),
            pmod(F.hash("event_id"), lit(_CHARGE_SALT_COUNT)).alias("salt"),
        )
        bookings = (
            filter_production(stream)
            .filter(has_event_name("booking_initialized"))
            .select(
                col("entity_id").alias("reservation_id"),
                col("event_id").alias("booking_event_id"),
                col("occurred_at").alias("booked_at"),
            )
        )
        period = time_bucket("booked_at", self.horizon)
        bookings = bookings.dropDuplicates().withColumn(
            "period", explode(array(period, period + 1))
        )
        bookings = bookings.withColumn(
            "salt", explode(lit(list(range(_CHARGE_SALT_COUNT))))
        )
        is_within_horizon = col("charged_at").between(
            col("booked_at"), shift_timestamp("booked_at", self.horizon)
        )
        matches = (
            charges.dropDuplicates()
            .join(bookings, ["reservation_id", "period", "salt"])
            .filter(is_within_horizon)
        )
        return matches.withColumn("delay_ms", millis_between("booked_at", "charged_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.matches.write(batch_id, batch)

    def result(self) -> DataFrame:
        return self.matches.read().drop("batch_id")


def _get_unseen_events(batch: DataFrame) -> DataFrame:
    """Return the earliest delivery of each event that has no duplicate marker in `batch`.

    A marker is null in every delivery column except `event_id`, so it sorts first and no anti join is needed.
    """
    return (
        event_dedup(batch.select(*EVENTS.names, "is_delivery"))
        .filter("is_delivery")
        .drop("is_delivery")
    )
