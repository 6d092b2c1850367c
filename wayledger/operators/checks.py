"""Declarative data quality checks. Each check can list its violations and passes if there are none.

Only `NotNull` treats nulls as violations. Severity is "error", or "warn" for checks that may fail in a healthy run.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wayledger.operators.joins import lookup_join


@dataclass(frozen=True, eq=False)
class Check(ABC):
    test: ClassVar[str]
    column: str | tuple[str, ...]
    severity: str = field(default="error", kw_only=True)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,) if isinstance(self.column, str) else self.column

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return the failing rows or, for a key check, one row per failing key."""


class RowCheck(Check):
    """A row-level check. A report evaluates all of a table's row checks in one scan."""

    @abstractmethod
    def is_violated(self) -> Column: ...

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_violated())


@dataclass(frozen=True, eq=False)
class NotNull(RowCheck):
    """Check that the column is not null in rows matching the SQL condition `where` (all rows by default)."""

    test = "not_null"
    where: str = "true"

    def is_violated(self) -> Column:
        return isnull(self.column) & expr(self.where)


@dataclass(frozen=True, eq=False)
class AcceptedValues(RowCheck):
    test = "accepted_values"
    values: tuple

    def is_violated(self) -> Column:
        return ~col(self.column).isin(*self.values)


@dataclass(frozen=True, eq=False)
class AcceptedRange(RowCheck):
    test = "accepted_range"
    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True

    def is_violated(self) -> Column:
        value = col(self.column)
        minimum = lit(self.minimum)
        maximum = lit(self.maximum)
        if self.inclusive:
            return (value < minimum) | (value > maximum)
        return (value <= minimum) | (value >= maximum)


@dataclass(frozen=True, eq=False)
class MatchesRegex(RowCheck):
    """Check that the entire value matches a regular expression."""

    test = "matches"
    pattern: str

    def is_violated(self) -> Column:
        return ~col(self.column).rlike(rf"\A(?:{self.pattern})\z")


class KeyCheck(Check):
    """A check on a per-key sum. A report evaluates checks with nested grouping keys in one scan."""

    @abstractmethod
    def addend(self) -> Column: ...

    @abstractmethod
    def is_violated_by(self, total: Column) -> Column: ...


class Unique(KeyCheck):
    """Check that a column or composite key has no duplicate values."""

    test = "unique"

    def addend(self) -> Column:
        return reduce(and_, map(isnotnull, self.columns)).cast("int")

    def is_violated_by(self, total: Column) -> Column:
        return total > 1

    def violations(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(*self.columns).agg(F.sum(self.addend()).alias("row_count"))
        return counts.filter(self.is_violated_by(col("row_count")))


@dataclass(frozen=True, eq=False)
class Relationship(Check):
    """Check referential integrity: every value must exist in `parent_column` of `parent`."""

    test = "relationships"
    parent: DataFrame
    parent_column: str

    def violations(self, df: DataFrame) -> DataFrame:
        parent_keys = self.parent.select(
            col(self.parent_column).alias(self.column)
        ).distinct()
        return lookup_join(
            df.filter(isnotnull(self.column)), parent_keys, self.columns, "left_anti"
        )


class OneCurrent(KeyCheck):
    """Check that each key of an SCD Type 2 table has exactly one interval with `is_current` set."""

    test = "one_current"

    def addend(self) -> Column:
        return when(col("is_current"), 1).otherwise(0)

    def is_violated_by(self, total: Column) -> Column:
        return total != 1

    def violations(self, df: DataFrame) -> DataFrame:
        counts = df.groupBy(*self.columns).agg(
            F.sum(self.addend()).alias("current_intervals"),
            count("*").alias("total_intervals"),
        )
        return counts.filter(self.is_violated_by(col("current_intervals")))


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """A custom check, reported as `name`, that passes if the query `find` returns no rows."""

    name: str
    find: Callable[[DataFrame], DataFrame]

    @property
    def test(self) -> str:
        return self.name

    def violations(self, df: DataFrame) -> DataFrame:
        return self.find(df)


def quality_report(
    table_name: str, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its violation count and outcome: "pass", or its severity if it fails."""
    checks_by_alias = {
        f"violations_{index}": check for index, check in enumerate(checks)
    }
    counts = _count_in_one_scan(df, checks_by_alias)
    remaining = {
        name: check
        for name, check in checks_by_alias.items()
        if name not in counts.columns
    }
    counts = counts.withColumns(
        {
            name: c.violations(df).agg(count("*")).scalar()
            for name, c in remaining.items()
        }
    )
    results = [
        struct(
            lit(table_name).alias("table_name"),
            lit(check.test).alias("test"),
            lit(",".join(check.columns)).alias("column_name"),
            lit(check.severity).alias("severity"),
            col(name).alias("violations"),
            when(col(name) == 0, "pass").otherwise(check.severity).alias("outcome"),
        )
        for name, check in checks_by_alias.items()
    ]
    return counts.select(inline(array(*results)), "table_rows")


def _count_in_one_scan(df: DataFrame, checks: dict[str, Check]) -> DataFrame:
    """Return one row with `table_rows` and violation counts for all row checks and one rollup of nested key checks."""
    key_checks = [name for name, check in checks.items() if isinstance(check, KeyCheck)]
    rollup_checks = []
    for name in sorted(key_checks, key=lambda name: -len(checks[name].columns)):
        if not rollup_checks or set(checks[name].columns) <= set(
            checks[rollup_checks[-1]].columns
        ):
            rollup_checks.append(name)

    addends = {
        name: check.is_violated().cast("int")
        for name, check in checks.items()
        if isinstance(check, RowCheck)
    }
    addends |= {name: checks[name].addend() for name in rollup_checks} | {
        "table_rows": lit(1)
    }
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in addends]
    counts = df.withColumns(addends)
    for name in rollup_checks:
        per_key = counts.groupBy(*checks[name].columns).agg(*sums)
        counts = per_key.withColumn(
            name, checks[name].is_violated_by(col(name)).cast("int")
        )
    return counts.agg(*sums)
