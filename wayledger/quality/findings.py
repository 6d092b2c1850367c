"""Diagnostics for failed data tests: duplicate keys, rule violations and stale feeds."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from wayledger.functions.times import to_millis, millis_between
from wayledger.operators.checks import RowCheck


def find_duplicate_keys(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys. `distinct_rows` is 1 for harmless redeliveries and higher for conflicting versions."""
    versions = rows.groupBy(rows.columns).agg(count("*").alias("copies"))
    counts = versions.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return counts.filter(col("row_count") > 1)


def find_rule_violations(rows: DataFrame, rules: Mapping[str, RowCheck]) -> DataFrame:
    """Return each row once per rule it violates, with `rule_name` and `severity` added."""
    violations = [
        when(
            rule.is_violated(),
            struct(lit(name).alias("rule_name"), lit(rule.severity).alias("severity")),
        )
        for name, rule in rules.items()
    ]
    return rows.select("*", inline(array(*violations))).filter(isnotnull("rule_name"))


def check_freshness(
    rows: DataFrame,
    landed_at: Column,
    as_of: datetime,
    max_age: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """When data last landed, and whether that is too long before `as_of` or never happened."""
    latest = rows.groupBy(*by).agg(F.max(landed_at).alias("latest_at"))
    age_ms = millis_between("latest_at", lit(as_of))
    return latest.withColumns(
        {"age_ms": age_ms, "is_stale": coalesce(age_ms > to_millis(max_age), lit(True))}
    )
