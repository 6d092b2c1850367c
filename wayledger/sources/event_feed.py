"""Validate landed JSON lines against the event envelope and route them to the event log or quarantine."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wayledger.functions import json_values as js
from wayledger.functions.json_text import get_raw_field
from wayledger.functions.times import utc_day
from wayledger.schemas import (
    EVENT_FEED,
    EVENTS,
    LONG,
    REQUIRED_EVENT_COLUMNS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from wayledger.scratch import materialize, short_lived_scratch
from wayledger.sources.event_log import LOGGED_EVENTS_SCHEMA, EventLog
from wayledger.sources.tables import Day, Table, collect_distinct_days

APPENDED_VERDICT = "appended"
REJECTED_LINES_SCHEMA = schema_of(EVENT_FEED, verdict=STRING)

_PARSERS_BY_TYPE = {
    STRING: js.string_only,
    LONG: js.integer_only,
    TIMESTAMP: js.as_instant,
}
_ENVELOPE_FIELDS = [
    field for field in EVENTS if field.name not in ("loaded_at", "payload")
]


def validate_lines(feed_df: DataFrame) -> DataFrame:
    """Add a `verdict` and the envelope columns to each feed line, copying `landed_at` to `loaded_at`.

    `verdict` is the first match among malformed (not a single JSON object), missing_required,
    bad_type and appended. Unknown fields are ignored, and `get_accepted_events` extracts the payload.
    The result is materialized because Spark would otherwise push a filter on `verdict` below the
    parsing step and reparse each line once per field.
    """
    field_names = [field.name for field in _ENVELOPE_FIELDS]
    json_fields = js.fields_as_struct(js.parse_document(col("raw_line")), field_names)
    typed_df = feed_df.withColumn("members", json_fields).withColumns(
        {
            field.name: _PARSERS_BY_TYPE[field.dataType](_get_json_member(field.name))
            for field in _ENVELOPE_FIELDS
        }
        | {"loaded_at": col("landed_at")}
    )
    is_missing_required = reduce(
        or_, (js.is_missing(_get_json_member(name)) for name in REQUIRED_EVENT_COLUMNS)
    )
    has_bad_type = reduce(
        or_,
        (isnull(name) & ~js.is_missing(_get_json_member(name)) for name in field_names),
    )
    verdict = (
        when(isnull("members"), "malformed")
        .when(is_missing_required, "missing_required")
        .when(has_bad_type, "bad_type")
        .otherwise(APPENDED_VERDICT)
    )
    return materialize(
        typed_df.select(
            *EVENT_FEED.names, verdict.alias("verdict"), *field_names, "loaded_at"
        ),
        "feed",
    )


def get_accepted_events(validated_df: DataFrame) -> DataFrame:
    """Return the valid lines in the event log schema, preserving each payload's raw JSON text."""
    accepted_df = validated_df.filter(col("verdict") == APPENDED_VERDICT)
    return accepted_df.withColumn(
        "payload", get_raw_field(col("raw_line"), "payload")
    ).select(LOGGED_EVENTS_SCHEMA.names)


class FeedIngest:
    """Writes each feed line exactly once to either the event log or the quarantine table under `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.log = EventLog(spark, base_dir)
        self.quarantine = Table(
            spark, f"{base_dir}/rejected_event_lines", REJECTED_LINES_SCHEMA
        )

    def ingest(self, feed_df: DataFrame) -> list[Day]:
        """Append lines that are not already stored. Return the partition dates of the feed's accepted events."""
        with short_lived_scratch(feed_df.sparkSession):
            validated_df = validate_lines(feed_df)
            accepted_df = get_accepted_events(validated_df)
            self.log.append(accepted_df)
            self.quarantine.append_missing(
                validated_df.filter(col("verdict") != APPENDED_VERDICT),
                narrow_by=("line_id",),
            )
            return collect_distinct_days(accepted_df, utc_day("occurred_at"))

    def stored_lines(self) -> DataFrame:
        """Return the `verdict` of every ingested line, with the event log columns for accepted lines."""
        logged_df = (
            self.log.read_all()
            .filter(isnotnull("line_id"))
            .withColumn("verdict", lit(APPENDED_VERDICT))
        )
        rejected_df = self.quarantine.read().select("line_id", "verdict")
        return logged_df.unionByName(rejected_df, allowMissingColumns=True)


def _get_json_member(name: str) -> Column:
    return col("members")[name]
