"""Text column expressions and helpers for preserving input columns through a transformation."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_count,
    sha2,
    translate,
    unhex,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return `text` as valid UTF-8, replacing null with an empty string and malformed bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty())


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses `lower`, which is equivalent and much faster than `translate`."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def pack_rows(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a `row` struct so that `extra_columns` can be added without name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unpack_rows(packed_df: DataFrame, **outputs: Column) -> DataFrame:
    """Flatten the `row` struct and append `outputs`, replacing any columns with the same name."""
    names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in outputs
    ]
    passthrough_columns = (col("row")[name].alias(name) for name in names)
    return packed_df.select(
        *passthrough_columns, *(column.alias(name) for name, column in outputs.items())
    )


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column."""
    packed_df = pack_rows(docs, fields=struct)
    return unpack_rows(
        packed_df,
        **{
            name: col("fields")[name]
            for name in packed_df.schema["fields"].dataType.names
        }
    )


def record_key(doc_id: Column, text: Column) -> Column:
    """Hash the id and text into a record key. Unlike the id, it is never null and only duplicates share it."""
    return unhex(
        sha2(concat(coalesce(doc_id.cast("string"), lit("")), lit(":"), text), 256)
    )


def select_distinct_records(
    docs: DataFrame, key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one full row per `record` key in `keys_df`. Each task deduplicates locally before the shuffle."""
    other_columns = col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(
        Window.partitionBy("record").orderBy(other_columns)
    )
    deduplicated_df = (
        pack_rows(docs, record=key)
        .withColumn("copy_no", row_number)
        .filter(col("copy_no") == 1)
    )
    return unpack_rows(
        deduplicated_df.join(keys_df.select("record"), "record", "left_semi")
    )
