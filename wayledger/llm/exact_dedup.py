"""Exact deduplication in Spark SQL, robust to hash collisions and to skew from heavily duplicated texts.

Texts are compared after ASCII lowercasing, with null treated as empty. Each duplicate group keeps the
row with the largest `doc_id`; null ids rank lowest.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, spark_partition_id, unhex, when

from wayledger.llm.rows import (
    ascii_lower,
    select_distinct_records,
    record_key,
    text_or_empty,
)
from wayledger.llm.storage import materialize_and_clean_shuffles

NUM_SALTS = 256

DigestFn = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def label_duplicates(docs_df: DataFrame, digest_fn: DigestFn = sha256) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for every input row, including duplicates.

    `kept` is true if the row's id equals its group's `keep_id`. Identical rows each count toward `group_size`
    and get the same `kept` value. The digest only distributes the work, so collisions do not affect correctness.
    Other columns are ignored, and empty input produces empty output.
    """
    hashed_df = _hash_contents(docs_df, digest_fn)
    # Retain the text as a secondary join key (`witness`) only for groups whose digests collide.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = _aggregate_duplicates(hashed_df).withColumn(
        "witness", when(has_collision, col("content")).otherwise("")
    )
    groups_df = materialize_and_clean_shuffles(
        groups_df.withColumn("collides", has_collision).drop("content"), "copy-groups"
    )
    collisions_df = materialize_and_clean_shuffles(
        groups_df.filter("collides").select("digest", "collides").distinct(),
        "collisions",
    )

    collision_key = when(col("collides"), col("content")).otherwise("").alias("witness")
    members_df = hashed_df.join(collisions_df, "digest", "left").select(
        "doc_id", "digest", collision_key
    )
    is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return members_df.join(groups_df, ["digest", "witness"]).select(
        "doc_id", "keep_id", "group_size", is_canonical, "digest"
    )


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return exactly one full row per distinct text, even if the canonical row is itself duplicated."""
    groups_df = _aggregate_duplicates(_hash_contents(docs_df, sha256))
    canonical_keys_df = materialize_and_clean_shuffles(
        groups_df.select(record_key(col("keep_id"), col("content")).alias("record")),
        "winners",
    )
    return select_distinct_records(
        docs_df,
        record_key(col("doc_id"), ascii_lower(text_or_empty())),
        canonical_keys_df,
    )


def _hash_contents(docs_df: DataFrame, digest_fn: DigestFn) -> DataFrame:
    normalized_df = docs_df.select(
        "doc_id", ascii_lower(text_or_empty()).alias("content")
    )
    return normalized_df.withColumn("digest", digest_fn(col("content")))


def _aggregate_duplicates(hashed_df: DataFrame) -> DataFrame:
    """Return one (digest, content, keep_id, group_size) per distinct text, using a three-stage salted aggregation.

    Every stage groups by the full content. The partial aggregate emits one row per text per input partition.
    These are combined into at most `NUM_SALTS` groups per text, which the final stage merges. The salt is
    derived from the partition id rather than a random value, so retried tasks shuffle rows deterministically.
    """
    salted_df = hashed_df.withColumn("salt", spark_partition_id() % NUM_SALTS)
    salted_groups_df = salted_df.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    by_content = salted_groups_df.repartition("digest").groupBy("digest", "content")
    return by_content.agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
