"""Helpers for parsing JSON once into a Spark variant and extracting typed fields from it."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    is_variant_null,
    lit,
    map_from_arrays,
    regexp_replace,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType, VariantType

from wayledger.functions import parsing
from wayledger.functions.json_paths import parse_path, spell_step
from wayledger.schemas import MONEY

# Maps the first two letters of a Spark type name to the corresponding JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "OB": "object",
    "AR": "array",
    "VO": "null",
}
# Spark parses numbers with an exponent or more than 38 digits as doubles.
_MAY_HAVE_DOUBLE_PATTERN = r"\d(?:[eE][-+]?\d+\s*(?:[,\]}]|\z)|[\d.]{38})"
_DOUBLE_PREFIX_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?[\d.]{1,38}+(?![\d.eE]))*+)'
)
_NUMBER_VALUE_PATTERN = (
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*(?:[,\]}]|\z))"
)


def parse_document(text: Column) -> Column:
    """Parse `text` into a variant, returning null unless it is exactly one valid JSON value.

    Assign the result to its own column: Spark only eliminates the repeated parse within a projection.
    """
    elements = _parse_with_sentinel(text).try_cast("array<variant>")
    return get(elements, when(get(elements, 1).try_cast("long") == xxhash64(text), 0))


def quote_lossy_numbers(text: Column) -> Column:
    """Quote numbers that would lose precision when parsed, so the `as_*` converters receive every digit."""
    quoted = regexp_replace(
        text, _DOUBLE_PREFIX_PATTERN + _NUMBER_VALUE_PATTERN, '$1"$2"'
    )
    return when(text.rlike(_MAY_HAVE_DOUBLE_PATTERN), quoted).otherwise(text)


def is_document(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value. Never returns null."""
    return try_variant_get(_parse_with_sentinel(text), "$[1]", "long").eqNullSafe(
        xxhash64(text)
    )


def may_contain_field(text: Column, *names: str) -> Column:
    """Prefilter to avoid parsing: return false if all named fields are definitely absent.

    The names must not require JSON escaping.
    """
    return reduce(or_, (text.contains(substring) for substring in (*names, "\\u")))


def get_field(document: Column, path: str) -> Column:
    """Return the value at a case-sensitive path, or null if absent. See `json_paths` for the syntax."""
    return traverse_path(document, parse_path(path))


def traverse_path(value: Column, steps: Sequence[str | int]) -> Column:
    for step in steps:
        segment = spell_step(step)
        if segment.endswith('"'):
            # Use a map lookup because Spark's path syntax does not support escapes.
            value = try_element_at(fields_as_map(value), lit(step))
        else:
            value = try_variant_get(value, f"${segment}", "variant")
    return value


def fields_as_struct(document: Column, names: Iterable[str]) -> Column:
    """Return the named top-level fields as a struct, or null if the document is not an object."""
    return document.try_cast(
        StructType([StructField(name, VariantType()) for name in names])
    )


def fields_as_map(document: Column) -> Column:
    """Return all top-level fields as a map, or null if the document is not an object."""
    return document.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, object, array or null), or SQL null if the value is absent."""
    type_by_prefix = map_from_arrays(
        lit(list(_JSON_TYPES)), lit(list(_JSON_TYPES.values()))
    )
    return try_element_at(type_by_prefix, F.substring(schema_of_variant(value), 1, 2))


def is_missing(value: Column) -> Column:
    """Check whether the value is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_whole_number(value: Column) -> Column:
    """Check for an integral number of any magnitude: true for 7.0, false for the string "7"."""
    spark_type = schema_of_variant(value)
    is_whole_double = (spark_type == "DOUBLE") & (value.try_cast("double") % 1 == 0)
    return spark_type.rlike(r"\A(BIGINT|DECIMAL\(\d+,0\))") | is_whole_double


def string_only(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def integer_only(value: Column) -> Column:
    """Return the value if it is a 64-bit integer literal with no fraction or exponent, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def as_text(value: Column) -> Column:
    """Cast a scalar to a string. Objects and arrays become null."""
    return when(~json_type(value).isin("object", "array"), value.try_cast("string"))


def as_money(value: Column) -> Column:
    """Convert a number or numeric string to a decimal rounded to nine places."""
    return parsing.parse_number(value.try_cast("string"), MONEY)


def as_integer(value: Column) -> Column:
    """Convert a whole number, or its string representation, to a long."""
    return parsing.parse_whole_number(value.try_cast("string"))


def as_boolean(value: Column) -> Column:
    """Convert a JSON boolean, or the string "true" or "false", to a boolean."""
    return parsing.parse_boolean(value.try_cast("string"))


def as_day(value: Column) -> Column:
    return parsing.parse_day(value.try_cast("string"))


def as_instant(value: Column) -> Column:
    return parsing.parse_instant(value.try_cast("string"))


def _parse_with_sentinel(text: Column) -> Column:
    """Parse `[<text>,<hash of text>]`, using the hash as a sentinel to detect trailing content.

    Spark's parser stops after the first value and ignores the rest. The hash is parsed as the second
    element only if the text has no trailing content.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )
