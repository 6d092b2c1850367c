"""Text-level JSON helpers for cases where Spark's parser would lose numeric precision or the original formatting.

Each function expects null or a string that passes `json_values.is_document`.
"""

import json
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, when
from pyspark.sql.types import ArrayType

from wayledger.functions.json_paths import spell_step
from wayledger.schemas import STRING, schema_of

_NAME_PREFIX_PATTERN = re.compile(r'\s*[{,]\s*(?=")')
_VALUE_PREFIX_PATTERN = re.compile(r"\s*:\s*")
# Decode numbers as their raw bytes. No other JSON type decodes to bytes, so they stay distinguishable.
_NUMBERS_AS_BYTES = {"parse_int": str.encode, "parse_float": str.encode}
_TYPE_NAMES = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def get_raw_field(document: Column, name: str) -> Column:
    """Return the raw JSON text of a top-level field's value. For duplicate keys, use the last occurrence."""

    @arrow_udf("string")
    def extract_field(texts: pa.Array) -> pa.Array:
        objects = _iter_fields(texts)
        return pa.array(
            [{key: value for key, _, value in fields}.get(name) for fields in objects],
            pa.string(),
        )

    return extract_field(document)


def drop_fields(document: Column, lowercase_names: Collection[str]) -> Column:
    """Remove the named top-level fields from a JSON object, matching keys case-insensitively."""

    @arrow_udf("string")
    def filter_fields(texts: pa.Array) -> pa.Array:
        objects = _iter_fields(texts)
        bodies = (
            ",".join(
                raw for key, raw, _ in fields if key.lower() not in lowercase_names
            )
            for fields in objects
        )
        return pa.array(bodies, pa.string())

    return when(
        document.isNotNull(), concat(lit("{"), filter_fields(document), lit("}"))
    )


@arrow_udf(ArrayType(schema_of(json_path=STRING, json_type=STRING, text=STRING)))
def leaves(documents: pa.Array) -> pa.Array:
    """Flatten each document into the path, type and text of every scalar, empty object and empty array."""
    decode = json.JSONDecoder(**_NUMBERS_AS_BYTES).decode
    leaf_type = pa.struct(
        dict.fromkeys(("json_path", "json_type", "text"), pa.string())
    )
    return pa.array(
        [text and list(_iter_leaves(decode(text))) for text in documents.to_pylist()],
        pa.list_(leaf_type),
    )


def _iter_fields(texts: pa.Array) -> Iterator[list[tuple[str, str, str]]]:
    """Yield each document's top-level fields as a list of (name, raw key-value pair, raw value)."""
    raw_decode = json.JSONDecoder(**_NUMBERS_AS_BYTES).raw_decode
    for text in texts.fill_null("").to_pylist():
        fields, end = [], 0
        while prefix := _NAME_PREFIX_PATTERN.match(text, end):
            name, end = raw_decode(text, prefix.end())
            value_start = _VALUE_PREFIX_PATTERN.match(text, end).end()
            _, end = raw_decode(text, value_start)
            fields.append((name, text[prefix.end() : end], text[value_start:end]))
        yield fields


def _iter_leaves(document: object) -> Iterator[tuple]:
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict | list) and value:
            children = value.items() if isinstance(value, dict) else enumerate(value)
            stack.extend((path + spell_step(step), child) for step, child in children)
        else:
            yield path.encode(errors="replace"), _TYPE_NAMES[type(value)], _scalar_text(
                value
            )


def _scalar_text(value: object) -> bytes | None:
    if isinstance(value, bool):
        return b"true" if value else b"false"
    if isinstance(value, str):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return value.encode(errors="replace")
    return value or None
