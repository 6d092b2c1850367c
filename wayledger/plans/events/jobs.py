"""Event-level jobs: deduplication, payload parsing, entity enrichment and PII handling."""

from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from wayledger.events import deliveries, links, payloads, privacy
from wayledger.plans.inputs import Inputs, LogAndFactSource, LogSource
from wayledger.scratch import output_folder
from wayledger.sources.event_log import EventLog
from wayledger.sources.tables import publish_table


def event_dedup(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Deduplicate events, keeping the first delivery of each."""
    return deliveries.event_dedup(Inputs(spark, data_dir, **source).log()).drop(
        "line_id"
    )


def payload_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Rebuild `stg_events`, promoting frequently used payload fields to typed columns."""
    promoted_df = payloads.promote_fields(Inputs(spark, data_dir, **source).log())
    return publish_table(promoted_df, f"{output_folder(spark, output_dir)}/stg_events")


def payload_extract(
    spark: SparkSession,
    data_dir: str,
    path: str = "price.amount",
    as_type: str = "money",
    **source: Unpack[LogSource],
) -> DataFrame:
    """Extract one payload field from each event as text, integer, money, boolean, day or instant."""
    return payloads.extract_field(
        Inputs(spark, data_dir, **source).log(), path, as_type
    )


def payload_flatten(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    **source: Unpack[LogSource],
) -> DataFrame:
    """Flatten payloads into path/value rows for schemaless querying, optionally filtered to one path."""
    return payloads.flatten_payloads(Inputs(spark, data_dir, **source).log(), path)


def payload_field_profile(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Profile the payload fields and types observed per event type, and flag whether they are registered."""
    inputs = Inputs(spark, data_dir, **source)
    return payloads.profile_payload_fields(
        inputs.log(), inputs.read("payload_registry")
    )


def entity_enrich(
    spark: SparkSession, data_dir: str, **source: Unpack[LogAndFactSource]
) -> DataFrame:
    """Enrich each event with the attributes of its hotel, user, booking or payment."""
    inputs = Inputs(spark, data_dir, **source)
    bookings_df = (
        inputs.history()
        .filter("is_current")
        .withColumnRenamed("new_status", "entity_status")
    )
    payments_df = inputs.payments_with_company().withColumnRenamed(
        "final_status", "entity_status"
    )
    return links.enrich_with_entities(
        deliveries.event_dedup(inputs.log(), "entity_type", "entity_id"),
        {
            "hotel": inputs.read("hotels").select("hotel_id", "hotel_name", "city"),
            "user": inputs.read("app_users").select(
                "user_id", "company_id", "user_role"
            ),
            "booking": bookings_df.select(
                "reservation_id", "company_id", "entity_status", "amount_usd"
            ),
            "payment": payments_df.select(
                "payment_key", "company_id", "entity_status", "amount_usd"
            ),
        },
    )


def charge_booking_link(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Join each charge to its booking and compute the delay between them, which is long for pay-later bookings."""
    return links.link_charges_to_bookings(Inputs(spark, data_dir, **source).log())


def user_pii_tokenize(
    spark: SparkSession, data_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Deterministically tokenize each user's name, email and phone. Use a secret `salt` for real data."""
    users_df = Inputs(spark, data_dir).read("app_users")
    return privacy.tokenize_pii(
        users_df.select("user_id", "company_id", *privacy.PII_FIELDS), salt
    )


def payload_pii_leaks(
    spark: SparkSession, data_dir: str, **source: Unpack[LogSource]
) -> DataFrame:
    """Find the services and events that leak PII into payloads, which should never contain it."""
    return privacy.find_pii_leak_sources(Inputs(spark, data_dir, **source).log())


def subject_erasure_rewrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove leaked PII from the stored event log for users who requested erasure."""
    inputs = Inputs(spark, data_dir)
    event_log = EventLog(spark, output_folder(spark, output_dir))
    event_log.start_from(inputs.log())
    redacted_df = privacy.erase_subjects(event_log, inputs.read("app_users"))
    return redacted_df.select(
        "event_id", "occurred_at", "received_at", "removed_fields", "payload"
    )
