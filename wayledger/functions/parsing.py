"""Strict string parsers that return null unless the entire input matches the expected format.

Spark's casts are lenient: they accept "2026" as a date and "1d" as a number.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    when,
)
from pyspark.sql.types import DataType, DecimalType

_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_NAIVE_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_ISO_INSTANT_PATTERN = (
    _DATE_PATTERN + r"T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)"
)
_OMITTED_SECONDS_PATTERN = r"(?<=T\d\d:\d\d)(?!:)"
_INTEGER_DECIMAL_TYPE = DecimalType(38, 0)


def _extract_full_match(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(rf"\A{pattern}\z"))


def parse_number(text: Column, as_type: DataType) -> Column:
    # Clamp extreme negative exponents: rounding 1e-999999999 needs a huge power of ten, and it is effectively 0.
    return regexp_replace(
        _extract_full_match(text, _NUMBER_PATTERN), r"[eE]-0*[1-9]\d{4,}", "e-9999"
    ).try_cast(as_type)


def parse_whole_number(text: Column) -> Column:
    """Parse a whole number, such as 7, 7.0 or 7e2, as a 64-bit integer."""
    plain_int = regexp_substr(text, lit(r"\A[+-]?\d+(?=(\.0*)?\z)")).try_cast("long")
    digits = replace(regexp_extract(text, r"[\d.]+", 0), lit("."))
    num_significant = length(rtrim(digits, lit("0")))
    num_int_digits = length(regexp_extract(text, r"\A[+-]?(\d*)", 1))
    exponent = coalesce(regexp_extract(text, r"[eE](.*)", 1).try_cast("double"), lit(0))
    int_text = when(
        (num_significant == 0) | (num_significant <= num_int_digits + exponent), text
    )
    return when(
        text.isNotNull(),
        coalesce(
            plain_int, parse_number(int_text, _INTEGER_DECIMAL_TYPE).try_cast("long")
        ),
    )


def parse_boolean(text: Column) -> Column:
    return _extract_full_match(text, "(true|false)").try_cast("boolean")


def parse_day(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd format."""
    return _extract_full_match(text, _DATE_PATTERN).try_cast("date")


def parse_utc_time(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm:ss timestamp as UTC."""
    return concat(
        _extract_full_match(text, _NAIVE_TIMESTAMP_PATTERN), lit("Z")
    ).try_cast("timestamp_ltz")


def parse_instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp with a Z suffix or UTC offset."""
    with_seconds = regexp_replace(
        _extract_full_match(text, _ISO_INSTANT_PATTERN), _OMITTED_SECONDS_PATTERN, ":00"
    )
    return with_seconds.try_cast("timestamp_ltz")
