"""General-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, equal_null, lit, sha2, when


def is_distinct_from(left: str, right: str) -> Column:
    """Compare two columns for null-safe inequality. Never returns null."""
    return ~equal_null(left, right)


def replace_values(value: Column, replacements: Mapping[str, str]) -> Column:
    """Map values using `replacements`, leaving unmatched values unchanged."""
    result = value
    for old, new in replacements.items():
        result = when(value == old, new).otherwise(result)
    return result


def salted_hash(value: Column, salt: str) -> Column:
    """Pseudonymize PII as a deterministic, salted SHA-256 hex digest. Nulls are preserved."""
    return sha2(concat(lit(salt), value), 256)
