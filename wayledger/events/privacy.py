"""PII handling for event payloads: tokenization, leak detection and erasure."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    map_keys,
    posexplode,
    struct,
    to_json,
    transform,
    when,
)

from wayledger.functions import json_values as js
from wayledger.functions.json_text import drop_fields
from wayledger.functions.values import salted_hash
from wayledger.operators.joins import lookup_join
from wayledger.scratch import materialize
from wayledger.sources.event_log import EventLog
from wayledger.sources.tables import collect_distinct_days

PII_FIELDS = ("full_name", "email", "phone")


def tokenize_pii(
    df: DataFrame, salt: str, fields: Sequence[str] = PII_FIELDS
) -> DataFrame:
    """Replace each field with `<field>_token`, and add a JSON `payload` of the tokens that is safe to log."""
    tokens = {name: salted_hash(col(name), salt) for name in fields}
    payload = to_json(
        struct(*(token.alias(name) for name, token in tokens.items())),
        {"ignoreNullFields": "true"},
    )
    return df.withColumns(
        {f"{name}_token": token for name, token in tokens.items()}
        | {"payload": payload}
    ).drop(*fields)


def find_pii_leak_sources(log: DataFrame) -> DataFrame:
    """Summarize PII leaks by service, event name and field, with the number of users exposed.

    As in erasure, a row is attributed to its subject, and also to its entity if that entity is a user.
    """
    payload_fields = js.fields_as_map(js.parse_document(col("payload")))
    leaks = log.filter(_may_contain_pii()).withColumn(
        "field_name", explode(_find_pii_fields(payload_fields))
    )
    user_leaks = leaks.select(
        "*",
        posexplode(array("subject_user_id", _entity_user_id())).alias(
            "owner_no", "owner"
        ),
    )
    return user_leaks.groupBy("source_service", "event_name", "field_name").agg(
        count_if(col("owner_no") == 0).alias("deliveries"),
        count_distinct("owner").alias("subjects"),
        F.max("occurred_at").alias("last_seen_at"),
    )


def erase_subjects(log: EventLog, users: DataFrame) -> DataFrame:
    """Remove PII fields from the payloads of users who requested erasure, and return the changed rows.

    This is the only exception to the log being append-only. Only the affected date partitions are
    rewritten, and no rows are deleted.
    """
    users_to_erase = users.filter(isnotnull("erasure_requested_at")).select("user_id")
    stored = log.table.read_for_update()
    pii_candidates = stored.filter(_may_contain_pii())
    changed = materialize(
        _scrub_payloads(pii_candidates, users_to_erase).filter(
            isnotnull("removed_fields")
        ),
        "erased",
    )
    affected_days = collect_distinct_days(changed, "event_date")
    if affected_days:
        partition_filter = log.table.on_days(affected_days)
        without_pii = stored.filter(partition_filter & ~_may_contain_pii())
        log.table.rewrite_days(
            without_pii.unionByName(
                _scrub_payloads(
                    pii_candidates.filter(partition_filter), users_to_erase
                ).select(without_pii.columns)
            )
        )
    return changed


def _entity_user_id() -> Column:
    return when(col("entity_type") == "user", col("entity_id"))


def _may_contain_pii() -> Column:
    return coalesce(js.may_contain_field(lower("payload"), *PII_FIELDS), lit(False))


def _find_pii_fields(payload_fields: Column) -> Column:
    """Return the PII field names in `payload_fields`, matched case-insensitively and sorted alphabetically."""
    names = transform(map_keys(payload_fields), lambda name: lower(name))
    return array_intersect(lit(sorted(PII_FIELDS)), names)


def _scrub_payloads(deliveries: DataFrame, users_to_erase: DataFrame) -> DataFrame:
    """Return all `deliveries` with the given users' PII removed, setting `removed_fields` where the payload changed."""
    subject_lookup = users_to_erase.select(
        col("user_id").alias("subject_user_id"), lit(True).alias("is_subject")
    )
    entity_lookup = users_to_erase.select(
        col("user_id").alias("entity_id"), lit(True).alias("is_entity")
    )
    flagged = lookup_join(
        lookup_join(deliveries, subject_lookup, ["subject_user_id"]),
        entity_lookup,
        ["entity_id"],
    )
    should_erase = col("is_subject") | (
        col("is_entity") & _entity_user_id().isNotNull()
    )
    parsed = flagged.withColumn(
        "members",
        js.fields_as_map(js.parse_document(when(should_erase, col("payload")))),
    )

    detected_fields = _find_pii_fields(col("members"))
    payload_to_scrub = when(isnotnull("removed_fields"), col("payload"))
    return (
        parsed.withColumn(
            "removed_fields",
            when(array_size(detected_fields) > 0, array_join(detected_fields, ",")),
        )
        .withColumn(
            "payload", coalesce(drop_fields(payload_to_scrub, PII_FIELDS), "payload")
        )
        .select(*deliveries.columns, "removed_fields")
    )
