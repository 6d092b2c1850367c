"""Landing directory readers, and backfills that replay archived raw tables through those directories."""

import json
from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from wayledger.paths import SharedPath
from wayledger.schemas import subset
from wayledger.sources.raw import RAW_SCHEMAS, RawLayer
from wayledger.sources.tables import Table

# Lines with an embedded line break or a leading byte-order mark do not round-trip through a text file.
_UNWRITABLE_LINE_PATTERN = r"[\r\n]|\A\uFEFF"
# File sizes never sum to exactly the batch size; without headroom, leftover files would need an extra batch.
_BATCH_HEADROOM_FACTOR = 1.2
# An interruption loses the in-progress batch, so large tables use more batches rather than larger ones.
MAX_BATCH_BYTES = 16 * 1024**3
# Lists the source files of a landing run and marks the run's directory as complete.
_MANIFEST_FILE = "_raw_files.json"


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of text files as (file_name, raw_line) rows.

    A large export may arrive as part files in a `file=<name>` subdirectory; its `file_name` is then `<name>`.
    """
    text_df = spark.read.option("recursiveFileLookup", True).text(input_dir)
    path = _percent_decode(col("_metadata.file_path"))
    parent_dir = substring_index(substring_index(path, "/", -2), "/", 1)
    export_name = when(
        parent_dir.startswith("file="),
        _percent_decode(substring_index(parent_dir, "=", -1)),
    )
    file_name = coalesce(export_name, substring_index(path, "/", -1))
    return text_df.select(file_name.alias("file_name"), col("value").alias("raw_line"))


def restore_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Write archived (file_name, line_no, raw_line) rows as text files in a new directory and read them back.

    Lines that would not round-trip through a text file are added directly to the result.
    """
    is_writable = ~col("raw_line").rlike(_UNWRITABLE_LINE_PATTERN) & (
        col("file_name") != ""
    )
    sorted_df = lines_df.filter(is_writable).sortWithinPartitions(
        "file_name", "line_no"
    )
    sorted_df.select(col("file_name").alias("file"), "raw_line").write.partitionBy(
        "file"
    ).text(output_dir)
    unwritable_df = lines_df.filter(~is_writable).select("file_name", "raw_line")
    return read_lines(lines_df.sparkSession, output_dir).unionByName(unwritable_df)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    bytes_per_batch: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(input_dir)
    )


def replay_table(
    raw: RawLayer,
    table_name: str,
    landing_dir: str,
    columns: Sequence[str] = (),
    num_batches: int = 3,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a raw table, or selected `columns`, in roughly `num_batches` batches of at most `max_batch_bytes`.

    Each raw file is copied to `landing_dir` once, when first discovered, so the table may grow between
    runs. A file modified after that raises an error, because new rows cannot be distinguished from replays.
    """
    schema = (
        subset(RAW_SCHEMAS[table_name], *columns)
        if columns
        else RAW_SCHEMAS[table_name]
    )
    landing_path = SharedPath(raw.spark, landing_dir)
    manifests = [
        path
        for run in landing_path.child_names()
        if (path := landing_path / run / _MANIFEST_FILE).exists()
    ]
    landed_files = {
        path: size
        for manifest in manifests
        for path, size in json.loads(manifest.read_text()).items()
    }
    source_files = dict(
        raw.spark.read.format("binaryFile")
        .load(raw.path(table_name))
        .select("path", "length")
        .collect()
    )
    if changed_paths := [
        path
        for path, size in source_files.items()
        if landed_files.get(path, size) != size
    ]:
        raise ValueError(
            f"{changed_paths[0]} has changed since it was streamed; new rows must come in new files"
        )

    new_files = {
        path: size for path, size in source_files.items() if path not in landed_files
    }
    if new_files or not manifests:
        # Set basePath to the table directory to preserve any partition columns.
        read_options = (
            {"basePath": raw.path(table_name)}
            if SharedPath(raw.spark, raw.path(table_name)).is_folder()
            else {}
        )
        new_df = (
            raw.spark.read.schema(schema).options(**read_options).parquet(*new_files)
        )
        run_table = Table(raw.spark, f"{landing_path}/run-{len(manifests)}", schema)
        run_table.overwrite(new_df, rows_per_file=ceil(new_df.count() / num_batches))
        (run_table.folder / "_unfinished.json").write_text(json.dumps(new_files))
        (run_table.folder / "_unfinished.json").move_to(
            run_table.folder / _MANIFEST_FILE
        )
    bytes_per_batch = min(
        max_batch_bytes,
        ceil(_BATCH_HEADROOM_FACTOR * landing_path.total_bytes() / num_batches),
    )
    return read_parquet_stream(
        raw.spark, f"{landing_path}/run-*", schema, bytes_per_batch
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text. Unlike URL query decoding, this preserves plus signs."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)
