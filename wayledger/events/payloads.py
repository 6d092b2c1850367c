"""Field extraction, profiling and contract validation for schemaless event payloads."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from wayledger.events.deliveries import (
    event_dedup,
    get_payload_field,
    with_parsed_payload,
)
from wayledger.functions import json_values as js
from wayledger.functions.json_paths import canonicalize_path, parse_path
from wayledger.functions.json_text import leaves
from wayledger.functions.parsing import parse_number
from wayledger.operators.joins import lookup_join
from wayledger.schemas import MONEY

READERS = {
    "text": js.as_text,
    "integer": js.as_integer,
    "money": js.as_money,
    "boolean": js.as_boolean,
    "day": js.as_day,
    "instant": js.as_instant,
}

# Payload fields that analysts query often, as column name -> (payload path, type).
PROMOTED_FIELDS = {
    "destination": ("destination", "text"),
    "check_in": ("check_in", "day"),
    "check_out": ("check_out", "day"),
    "results_count": ("results_count", "integer"),
    "filter_stars": ("filters.stars", "integer"),
    "search_id": ("search_id", "text"),
    "position_in_results": ("position_in_results", "integer"),
    "price_shown_usd": ("price_shown_usd", "money"),
    "hotel_id": ("hotel_id", "text"),
    "total_usd": ("total_usd", "money"),
    "approval_required": ("approval_required", "boolean"),
    "reservation_id": ("reservation_id", "text"),
    "amount_usd": ("amount_usd", "money"),
    "payment_policy": ("payment_policy", "text"),
}

_CONTRACT_KEY = ["event_name", "schema_version"]


def promote_fields(
    log: DataFrame, fields: Mapping[str, tuple[str, str]] = PROMOTED_FIELDS
) -> DataFrame:
    """Return one row per event with the given payload fields as typed columns.

    An invalid field becomes null without affecting the others.
    """
    # Extracting all top-level fields at once is much cheaper than searching the payload for each one.
    top_level_names = sorted(
        {
            step
            for path, _ in fields.values()
            for step in parse_path(path)[:1]
            if isinstance(step, str)
        }
    )
    events = with_parsed_payload(
        event_dedup(log, "event_name", "environment", "payload"), for_amounts=True
    )
    events = events.withColumn(
        "members", js.fields_as_struct(col("parsed_payload"), top_level_names)
    )
    promoted_columns = [
        _get_reader(as_type)(_promoted_value(path)).alias(name)
        for name, (path, as_type) in fields.items()
    ]
    return events.select("event_id", "event_name", "environment", *promoted_columns)


def extract_field(log: DataFrame, path: str, as_type: str) -> DataFrame:
    """Return one row per event with the `value` at the given payload path.

    The value is extracted before deduplication to avoid shuffling payloads.
    """
    value = _get_reader(as_type)(get_payload_field(path)).alias("value")
    return event_dedup(
        with_parsed_payload(log, for_amounts=True), "event_name", "environment", value
    )


def flatten_payloads(log: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per event and payload leaf (or only the leaf at `path`), with a value column per type.

    A leaf is a scalar, an empty object or an empty array. Null or invalid payloads produce no rows.
    """
    events = event_dedup(
        log,
        "event_name",
        when(js.is_document(col("payload")), col("payload")).alias("payload"),
    )
    flattened = events.select("event_id", "event_name", inline_outer(leaves("payload")))
    path_filter = (
        isnotnull("json_path")
        if path is None
        else col("json_path") == canonicalize_path(path)
    )

    def get_text_if_type(json_type: str) -> Column:
        return when(col("json_type") == json_type, col("text"))

    return flattened.filter(path_filter).select(
        *flattened.columns[:-1],
        get_text_if_type("string").alias("string_value"),
        parse_number(get_text_if_type("number"), MONEY).alias("number_value"),
        (get_text_if_type("boolean") == "true").alias("boolean_value"),
    )


def profile_payload_fields(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile the top-level fields observed for each event type: JSON types, counts and first and last seen times."""
    # Use explode_outer: with a plain explode, Spark would add a filter that parses every payload again.
    profile = (
        _with_payload_fields(event_dedup(log, *_CONTRACT_KEY, "occurred_at", "payload"))
        .select(
            *_CONTRACT_KEY,
            "occurred_at",
            explode_outer("members").alias("field_name", "value"),
        )
        .filter(isnotnull("field_name"))
        .groupBy(
            *_CONTRACT_KEY, "field_name", js.json_type(col("value")).alias("json_type")
        )
        .agg(
            count("*").alias("event_count"),
            F.min("occurred_at").alias("first_seen_at"),
            F.max("occurred_at").alias("last_seen_at"),
        )
    )
    registered_fields = registry.select(
        *_CONTRACT_KEY, col("field_path").alias("field_name"), "field_type"
    )
    joined = profile.join(registered_fields, [*_CONTRACT_KEY, "field_name"], "left")
    return joined.select(
        *profile.columns, isnotnull("field_type").alias("is_registered")
    )


def contract_violations(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per event and violation: no_contract or not_object for a payload, missing or wrong_type for a field.

    Fields outside the contract are allowed, so producers can add fields without a new schema version.
    """
    validated = with_contract_violations(
        event_dedup(log, *_CONTRACT_KEY, "payload"), registry
    )
    return validated.select(
        "event_id", *_CONTRACT_KEY, inline_outer("problems")
    ).filter(isnotnull("problem"))


def with_contract_violations(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Add a `problems` array with one (field_path, problem) struct per violation. See `contract_violations`."""
    field = struct(
        "field_path",
        split("field_path", r"\.").alias("steps"),
        "field_type",
        "is_required",
    )
    contracts = registry.groupBy(_CONTRACT_KEY).agg(collect_list(field).alias("fields"))

    def with_value(field: Column) -> Column:
        return field.withField(
            "value", _resolve_field_path(col("members"), field["steps"])
        ).dropFields("steps")

    def build_result(field_path: Column, violation: Column) -> Column:
        return struct(field_path.alias("field_path"), violation.alias("problem"))

    def validate_field(field: Column) -> Column:
        missing_check = when(
            js.is_missing(field["value"]), when(field["is_required"], "missing")
        )
        return build_result(
            field["field_path"],
            missing_check.when(
                ~_matches_field_type(field["value"], field["field_type"]), "wrong_type"
            ),
        )

    payload_violation = when(isnull("fields"), "no_contract").when(
        isnull("members"), "not_object"
    )
    field_results = transform(transform("fields", with_value), validate_field)
    results = when(payload_violation.isNull(), field_results).otherwise(
        array(build_result(lit(None).cast("string"), payload_violation))
    )
    violations = F.filter(results, lambda result: result["problem"].isNotNull())
    return _with_payload_fields(lookup_join(events, contracts, _CONTRACT_KEY)).select(
        *events.columns, violations.alias("problems")
    )


def _get_reader(as_type: str) -> Callable[[Column], Column]:
    if as_type not in READERS:
        raise ValueError(f"Unknown type {as_type!r}; choose from {', '.join(READERS)}")
    return READERS[as_type]


def _promoted_value(path: str) -> Column:
    steps = parse_path(path)
    if steps and isinstance(steps[0], str):
        return js.traverse_path(col("members")[steps[0]], steps[1:])
    return get_payload_field(path)


def _with_payload_fields(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "members", js.fields_as_map(js.parse_document(col("payload")))
    )


def _resolve_field_path(payload_fields: Column, steps: Column) -> Column:
    def get_nested_field(value: Column, name: Column) -> Column:
        return try_element_at(js.fields_as_map(value), name)

    top_level_value = try_element_at(payload_fields, get(steps, 0))
    return aggregate(
        F.slice(steps, 2, array_size(steps)), top_level_value, get_nested_field
    )


def _matches_field_type(value: Column, field_type: Column) -> Column:
    return (
        when(field_type == "integer", js.is_whole_number(value))
        .when(field_type == "date", js.as_day(value).isNotNull())
        .when(field_type == "timestamp", js.as_instant(value).isNotNull())
        .otherwise(js.json_type(value) == field_type)
    )
