"""Parquet tables with a declared schema, and their write operations.

Every write except `append` is safe to retry after an interruption. Assumes one writer per table at a time.
"""

import json
import secrets
from collections.abc import Collection, Sequence
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, isnull, lit, struct
from pyspark.sql.types import DateType, IntegralType, StringType, StructType

from wayledger.functions.times import utc_day
from wayledger.operators.joins import lookup_join, bloom_prefilter
from wayledger.paths import SharedPath
from wayledger.schemas import DATE, schema_of
from wayledger.scratch import materialize

# A partition date formatted as yyyy-MM-dd, or None for the null partition.
Day = str | None

LARGE_TABLE_SETTING = "spark.wayledger.largeTableBytes"
DEFAULT_LARGE_TABLE_BYTES = 256 * 1024 * 1024

_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# The staging subdirectory for rewrites, which Spark readers ignore, and the plan file's name in each phase.
_PENDING = "_pending"
_PLANNED = "_PLANNED"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at `path` with `df` and return the stored table."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as the temporary view `name`. It is recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df


def collect_distinct_days(df: DataFrame, date_column: Column | str) -> list[Day]:
    """Collect the distinct dates, sorted with None first. The size is bounded by the date range, not the row count."""
    date_rows = (
        df.select(date_column)
        .toDF("day")
        .distinct()
        .select(col("day").cast("string"))
        .collect()
    )
    return sorted((row.day for row in date_rows), key=lambda value: value or "")


def is_large(stored_df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate justifies an extra pass to reduce the shuffle."""
    threshold = int(
        stored_df.sparkSession.conf.get(
            LARGE_TABLE_SETTING, str(DEFAULT_LARGE_TABLE_BYTES)
        )
    )
    return (
        int(str(stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold
    )


def filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `stored_df` whose key appears in `batch_df`.

    Large inputs go through a Bloom filter first to avoid a full shuffle when the batch is too big to broadcast.
    """
    candidates_df = (
        bloom_prefilter(stored_df, batch_df, key_columns)
        if is_large(stored_df)
        else stored_df
    )
    return lookup_join(
        candidates_df, batch_df.select(*key_columns), key_columns, "left_semi"
    )


class Table:
    """A table backed by a directory of Parquet files. Reads as empty if the directory does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.folder = SharedPath(spark, path)
        # Spark reads every Parquet column as nullable, and rows read back must still conform to the schema.
        self.schema = schema.toNullable()

    def is_built(self) -> bool:
        """Finish any pending replacement and return whether the table has a completed write. For writers only."""
        self._finish_switch()
        return (self.folder / "_SUCCESS").exists()

    def require_built(self) -> Self:
        """Raise if the table is not built, so readers do not mistake a mistyped path for an empty table."""
        if not (self._current_build() / "_SUCCESS").exists():
            raise FileNotFoundError(f"No table has been built in {self.folder}")
        return self

    def read(self) -> DataFrame:
        build_dir = self._current_build()
        return (
            self.spark.read.schema(self.schema).parquet(str(build_dir))
            if build_dir.exists()
            else self._no_rows()
        )

    def read_for_update(self) -> DataFrame:
        """Complete any interrupted write, then read the table. Writers must use this instead of `read`."""
        self._finish_switch()
        return self.read()

    def replace(self, df: DataFrame) -> None:
        """Rebuild the table, keeping the previous build until the new one is fully staged in `<name>.next`."""
        if not self.is_built():
            self.overwrite(df)
            return
        staging = self._next_build()
        staging.overwrite(self._conform(df))
        (staging.folder / _STAGED).touch()
        self._finish_switch()
        staging.folder.discard()

    def overwrite(self, df: DataFrame, rows_per_file: int | None = None) -> None:
        """Like `replace`, but without staging. For intermediate tables that are only read once built."""
        file_options = (
            {"maxRecordsPerFile": str(rows_per_file)} if rows_per_file else {}
        )
        self._write(
            df, "overwrite", {"partitionOverwriteMode": "static", **file_options}
        )

    def append(self, df: DataFrame) -> None:
        # With Hadoop's default attempt ID, this job would also commit files left behind by a killed job.
        self._write(
            df,
            "append",
            {"mapreduce.job.application.attempt.id": str(secrets.randbits(30))},
        )

    def append_missing(
        self, df: DataFrame, narrow_by: Sequence[str], editable: Sequence[str] = ()
    ) -> None:
        """Append idempotently, skipping rows written by an earlier, possibly interrupted, call with the same input.

        Rows are compared as multisets, so exact duplicates within `df` are preserved. A row still counts as
        stored if only its `editable` columns have changed. The scan is limited to the input's min/max range
        for each `narrow_by` column (date, integer or string).
        """
        df = self._conform(df)
        if self.folder.exists():
            stored_df = (
                self.read_for_update()
                .filter(_build_range_filter(df, narrow_by))
                .select(df.columns)
            )
            if not stored_df.isEmpty():
                df = _exclude_stored_rows(df, stored_df, editable)
        self.append(df)

    def _next_build(self) -> "Table":
        return Table(self.spark, f"{self.folder}.next", self.schema)

    def _current_build(self) -> SharedPath:
        """Return the directory to read. While a staged build is being published, it is the only complete copy."""
        staging_dir = self._next_build().folder
        return staging_dir if (staging_dir / _STAGED).exists() else self.folder

    def _finish_switch(self) -> None:
        staging = self._next_build()
        if (staging.folder / _STAGED).exists():
            self.overwrite(staging.read())
            (staging.folder / _STAGED).move_to(staging.folder / _PUBLISHED)

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            [lit(None).cast(f.dataType).alias(f.name) for f in self.schema]
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write

    def _write(self, df: DataFrame, mode: str, options: dict[str, str]) -> None:
        writer = self._writer(self._conform(df)).mode(mode).options(**options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            str(self.folder)
        )


class DatePartitionedTable(Table):
    """A table partitioned by date, with each file sorted by `cluster_by`.

    `partition_column` is either a date column in `schema` or is derived as the UTC date of
    `timestamp_column`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str,
        timestamp_column: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            (
                schema_of(schema, **{partition_column: DATE})
                if timestamp_column
                else schema
            ),
        )
        self.columns = schema.names
        self.day_column = partition_column
        self._day_of = timestamp_column
        self._cluster_by = cluster_by

    def rows(self) -> DataFrame:
        """Read only the declared columns, in schema order."""
        return self.read().select(self.columns)

    def with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.day_column, utc_day(self._day_of))
            if self._day_of
            else df
        )

    def on_days(self, days: Collection[Day]) -> Column:
        """Build a partition-pruning filter for `days`."""
        return coalesce(col(self.day_column).cast("string"), lit("")).isin(
            [day or "" for day in days]
        )

    def days_between(self, start_date: date | None, end_date: date | None) -> list[Day]:
        """List the existing partition dates in an inclusive, optionally open-ended, range."""
        prefix = f"{self.day_column}="
        start = str(start_date or date.min)
        end = str(end_date or date.max)
        days = (
            name.removeprefix(prefix)
            for name in self.folder.child_names()
            if name.startswith(prefix)
        )
        return [day for day in days if start <= day <= end]

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the partitions for `days`, which must exist. Unlike a filter, this avoids listing other partitions."""
        if not days:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option(
            "basePath", str(self.folder)
        )
        return reader.parquet(
            *(f"{self.folder}/{self._folder_name(day)}" for day in days)
        )

    def rows_matching(
        self, stored_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Like `filter_by_batch_keys`, with partition pruning for large tables.

        A key may be in any partition, so the key columns are scanned before full rows are read.
        """
        if is_large(stored_df):
            stored_df = stored_df.filter(
                self.on_days(
                    collect_distinct_days(
                        filter_by_batch_keys(stored_df, batch_df, key_columns),
                        self.day_column,
                    )
                )
            )
        return filter_by_batch_keys(stored_df, batch_df, key_columns)

    def stored_versions(
        self, stored_df: DataFrame, batch_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Like `rows_matching`, for updates to a table that is unique on `key_columns`.

        Rows rarely change partition, so large tables are searched in the batch's partitions first. Unmatched
        keys are then looked up in the other partitions, where Parquet statistics skip files outside the key range.
        """
        if not is_large(stored_df):
            return filter_by_batch_keys(stored_df, batch_df, key_columns)
        in_batch_partitions = self.on_days(
            collect_distinct_days(self.with_day(batch_df), self.day_column)
        )
        matched_df = materialize(
            filter_by_batch_keys(
                stored_df.filter(in_batch_partitions), batch_df, key_columns
            ),
            "matches",
        )
        unmatched_df = materialize(
            batch_df.select(*key_columns).join(
                matched_df, list(key_columns), "left_anti"
            ),
            "unmatched",
        )
        other_partitions_df = stored_df.filter(
            ~in_batch_partitions & _build_range_filter(unmatched_df, key_columns)
        )
        return matched_df.unionByName(
            self.rows_matching(other_partitions_df, unmatched_df, key_columns)
        )

    def append(self, df: DataFrame) -> None:
        self._finish_stopped_rewrite()
        super().append(df)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`, which must come from another table."""
        self._finish_stopped_rewrite()
        self._swap_days(df)

    def read_for_update(self) -> DataFrame:
        self._finish_stopped_rewrite()
        return self.read()

    def rewrite_days(
        self,
        df: DataFrame,
        vacated: Collection[Day] = (),
        kept_files: Collection[str] = (),
    ) -> None:
        """Like `replace_days`, for rows derived from `read_for_update`.

        Spark replaces partitions one at a time, so an interruption could lose the only copy of some rows.
        The new partitions are therefore fully staged first, letting the next writer finish the swap. All
        rewrites share one staging directory, so data left by an interrupted rewrite is not orphaned.

        `vacated` lists partitions that rows were removed from; they are emptied if `df` has no rows for them.
        `kept_files` lists files, as `<partition directory>/<file name>`, to preserve without reading them.
        """
        staging = self._staging()
        staging.overwrite(self.with_day(df))
        (staging.folder / _PLANNED).write_text(
            json.dumps([list(vacated), list(kept_files)])
        )
        (staging.folder / _PLANNED).move_to(staging.folder / _STAGED)
        self._publish(staging)
        staging.folder.discard()

    def _staging(self) -> Table:
        return Table(self.spark, f"{self.folder}/{_PENDING}", self.schema)

    def _finish_stopped_rewrite(self) -> None:
        self._finish_switch()
        if (self.folder / _PENDING / _STAGED).exists():
            self._publish(self._staging())

    def _publish(self, staging: Table) -> None:
        staged_df, (vacated, kept_files) = staging.read(), json.loads(
            (staging.folder / _STAGED).read_text()
        )
        file_moves = [
            (self.folder / name, staging.folder / f"_kept/{name}")
            for name in kept_files
        ]
        for original_path, backup_path in file_moves:
            if not backup_path.exists():
                original_path.move_to(backup_path)
        self._swap_days(staged_df)
        for original_path, backup_path in file_moves:
            backup_path.move_to(original_path)
        for day in set(vacated).difference(
            collect_distinct_days(staged_df, self.day_column) if vacated else ()
        ):
            empty_df = self._no_rows().drop(self.day_column)
            empty_df.write.mode("overwrite").parquet(
                f"{self.folder}/{self._folder_name(day)}"
            )
        (staging.folder / _STAGED).move_to(staging.folder / _PUBLISHED)

    def _folder_name(self, day: Day) -> str:
        return f"{self.day_column}={day or _NULL_PARTITION_NAME}"

    def _swap_days(self, df: DataFrame) -> None:
        self._write(df, "overwrite", {"partitionOverwriteMode": "dynamic"})

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(self.with_day(df))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalance to coalesce small partitions into one task and split skewed partitions across several.
        rebalanced_df = df.hint("rebalance", col(self.day_column))
        clustered_df = rebalanced_df.sortWithinPartitions(
            self.day_column, *self._cluster_by
        )
        return clustered_df.write.partitionBy(self.day_column)


def _exclude_stored_rows(
    df: DataFrame, stored_df: DataFrame, editable: Sequence[str]
) -> DataFrame:
    missing_df = df.exceptAll(stored_df)
    if not editable:
        return missing_df
    immutable_fields = struct(
        *(name for name in df.columns if name not in editable)
    ).alias("_fixed_part")
    possibly_edited_df = stored_df.exceptAll(df).select(immutable_fields).distinct()
    return lookup_join(
        missing_df.select("*", immutable_fields),
        possibly_edited_df,
        ["_fixed_part"],
        "left_anti",
    ).drop("_fixed_part")


def _build_range_filter(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a min/max filter on `columns` that matches every row of `df`.

    Bounds are collected as strings, so only date, integer and string columns are used.
    """
    columns = [
        c
        for c in columns
        if isinstance(df.schema[c].dataType, DateType | IntegralType | StringType)
    ]
    column_stats = df.select(
        [
            struct(F.min(c).cast("string"), F.max(c).cast("string"), bool_or(isnull(c)))
            for c in columns
        ]
    ).first()
    condition = lit(True)
    for name, (min_value, max_value, has_nulls) in zip(columns, column_stats or ()):
        data_type = df.schema[name].dataType
        in_range = col(name).between(
            lit(min_value).cast(data_type), lit(max_value).cast(data_type)
        )
        condition &= (in_range | isnull(name)) if has_nulls else in_range
    return condition
