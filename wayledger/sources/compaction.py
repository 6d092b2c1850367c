"""Compaction of the small files that frequent appends and late-arriving rows create in date partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, substring_index

from wayledger.scratch import materialize
from wayledger.sources.tables import DatePartitionedTable, collect_distinct_days

SMALL_FILE_BYTES = 8 * 1024 * 1024


def compact_days(
    table: DatePartitionedTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the small files in each date partition that has more than one, leaving larger files untouched.

    Returns each partition's row and file counts before compaction, with a `was_compacted` flag.
    """
    existing = table.read_for_update()
    partition_column = table.day_column
    relative_path = substring_index("_metadata.file_path", "/", -2).alias("name")
    is_small = col("_metadata.file_size") < small_file_bytes
    files = materialize(
        existing.groupBy(
            partition_column, relative_path, is_small.alias("is_small")
        ).count(),
        "files",
    )
    partition_stats = files.groupBy(partition_column).agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("files_before"),
        (count_if("is_small") > 1).alias("was_compacted"),
    )
    days_to_compact = collect_distinct_days(
        partition_stats.filter("was_compacted"), partition_column
    )
    if days_to_compact:
        large_files = (
            files.filter(table.on_days(days_to_compact) & ~col("is_small"))
            .select("name")
            .collect()
        )
        rows_to_compact = existing.filter(table.on_days(days_to_compact) & is_small)
        table.rewrite_days(
            rows_to_compact, kept_files=[file.name for file in large_files]
        )
    return partition_stats
