"""Upsert into a date-partitioned Parquet table, rewriting only the partitions that change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, isnull, lit, struct, when

from wayledger.scratch import materialize
from wayledger.sources.tables import (
    Day,
    DatePartitionedTable,
    collect_distinct_days,
    is_large,
)


class Upsert:
    """A planned merge of `rows`, at most one per `key`, into `table`. Changes are not written until `apply`.

    A row is inserted if its key is new. Otherwise it replaces the stored row, regardless of partition,
    unless the stored row is newer according to the `version` columns (nulls sort first).

    `changes` holds the inserted and updated rows, with each row's previous version in `replaced`.
    """

    def __init__(
        self,
        table: DatePartitionedTable,
        rows: DataFrame,
        key: Sequence[str],
        version: Sequence[str] = (),
    ):
        self.table = table
        self.key = list(key)
        self.stored = table.read_for_update()

        if is_large(self.stored):
            # Materialize the batch because the lookup on a large table references it several times.
            rows = materialize(rows, "batch")
        columns = self.stored.columns
        matched_df = table.stored_versions(self.stored, rows, key).select(
            *key, struct(*columns).alias("replaced")
        )
        should_update = struct(*columns) != col("replaced")
        if version:
            should_update &= struct(*version) >= struct(
                *(f"replaced.{name}" for name in version)
            )
        joined_df = (
            table.with_day(rows).select(columns).join(matched_df, self.key, "left")
        )
        self.changes = materialize(
            joined_df.filter(isnull("replaced") | should_update), "upsert"
        )

    def applied_to(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.join(self.changes, self.key, "left_anti").unionByName(
            self.changes.drop("replaced")
        )

    def apply(self) -> None:
        changed_days = self._changed_days()
        if changed_days:
            merged_df = self.applied_to(
                self.stored.filter(self.table.on_days(changed_days))
            )
            self.table.rewrite_days(
                merged_df,
                vacated=[
                    day for day, has_upserts in changed_days.items() if not has_upserts
                ],
            )

    def _changed_days(self) -> dict[Day, bool]:
        """Map each changed partition date to True if it receives rows, or False if rows are only removed."""
        partition_column = self.table.day_column
        addition = struct(col(partition_column).alias("day"), lit(True).alias("gains"))
        removal = struct(
            col("replaced")[partition_column].alias("day"), lit(False).alias("gains")
        )
        partition_changes = inline(
            when(isnull("replaced"), array(addition)).otherwise(
                array(addition, removal)
            )
        )
        changed_days_df = (
            self.changes.select(partition_changes)
            .groupBy(col("day").cast("string"))
            .agg(bool_or("gains"))
        )
        return dict(changed_days_df.collect())


def merge_upsert(
    table: DatePartitionedTable,
    rows: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Apply an `Upsert` and return its changes. The operation is idempotent and never deletes rows."""
    upsert = Upsert(table, rows, key, version)
    upsert.apply()
    return upsert.changes


def synchronize_table(table: DatePartitionedTable, rows: DataFrame) -> None:
    """Update the table to match `rows`, including deletes. Only partitions that differ are rewritten."""
    source_df = materialize(table.with_day(rows), "wanted")
    stored_df = table.read_for_update()
    signed_df = source_df.withColumn("_sign", lit(1)).unionByName(
        stored_df.withColumn("_sign", lit(-1))
    )
    diff_df = (
        signed_df.groupBy(stored_df.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus != 0")
    )
    changed_days = collect_distinct_days(diff_df, table.day_column)
    if changed_days:
        table.rewrite_days(
            source_df.filter(table.on_days(changed_days)), vacated=changed_days
        )
